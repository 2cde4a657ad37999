-- Kitchen counters of 2026-06-30 at 21:00 and the open order cards in display order.
WITH k AS (
  SELECT CAST(count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS BIGINT) AS pending,
         CAST(count(*) FILTER (WHERE lower(trim(status)) = 'preparing') AS BIGINT) AS preparing,
         CAST(count(*) FILTER (WHERE lower(trim(status)) = 'ready') AS BIGINT) AS ready,
         CAST(count(*) FILTER (WHERE lower(trim(status)) IN ('pending', 'preparing') AND CAST(floor(date_diff('second', created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) > 30) AS BIGINT) AS late
  FROM pos_orders WHERE CAST(created_at AS DATE) = DATE '2026-06-30'),
o AS (
  SELECT o.id, o.order_number, o.status, CAST(floor(date_diff('second', o.created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) AS elapsed_time, CAST(floor(date_diff('second', o.created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) > 30 AS is_late,
         CAST((SELECT count(DISTINCT l.id) FROM pos_order_lines l WHERE l.order_id = o.id) AS INTEGER) AS line_count,
         CAST(row_number() OVER (ORDER BY CASE WHEN lower(trim(o.status)) = 'preparing' THEN 0 ELSE 1 END,
                                          o.created_at, o.id) AS INTEGER) AS position
  FROM pos_orders o WHERE CAST(o.created_at AS DATE) = DATE '2026-06-30' AND lower(trim(o.status)) IN ('pending', 'preparing'))
SELECT k.*, (SELECT coalesce(list({'position': position, 'id': id, 'order_number': order_number, 'status': status,
                                    'elapsed_time': elapsed_time, 'is_late': is_late, 'line_count': line_count}
                                   ORDER BY position), []) FROM o) AS orders
FROM k
