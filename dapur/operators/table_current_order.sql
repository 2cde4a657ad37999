-- Each table with its latest open order when it is occupied.
WITH o AS (
  SELECT o.*, row_number() OVER (PARTITION BY table_id ORDER BY created_at DESC, id DESC) AS rn
  FROM pos_orders o WHERE lower(trim(status)) IN ('pending', 'preparing', 'ready')),
cur AS (SELECT * FROM o WHERE rn = 1)
SELECT t.id, t.table_number, t.status, cur.id AS order_id, cur.order_number,
       CASE WHEN cur.id IS NULL THEN NULL ELSE CAST((SELECT count(DISTINCT id) FROM pos_order_lines l
                                                    WHERE l.order_id = cur.id) AS BIGINT) END AS items_count,
       CASE WHEN cur.id IS NULL THEN NULL ELSE CAST(floor(date_diff('second', cur.created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) END AS duration
FROM dining_tables t
LEFT JOIN cur ON cur.table_id = t.id AND lower(trim(t.status)) = 'occupied'
