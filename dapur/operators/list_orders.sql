-- First page of 50 of all orders, newest first, with line counts.
WITH m AS (
  SELECT o.*, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM pos_orders o),
n AS (SELECT order_id, count(*) AS c FROM (SELECT DISTINCT order_id, id FROM pos_order_lines) GROUP BY 1)
SELECT CAST(m.position AS BIGINT) AS position, m.id, m.order_number, m.status, m.order_type,
       m.total AS total_amount, m.created_at, s.full_name AS created_by_name, t.table_number,
       CAST(coalesce(n.c, 0) AS BIGINT) AS item_count,
       CAST((SELECT count(*) FROM pos_orders) AS BIGINT) AS total,
       CAST(ceil((SELECT count(*) FROM pos_orders) / 50) AS BIGINT) AS total_pages
FROM m LEFT JOIN n ON n.order_id = m.id
LEFT JOIN staff s ON s.id = m.created_by
LEFT JOIN dining_tables t ON t.id = m.table_id
WHERE m.position <= 50
