-- First page of 50 of the orders of 2026-06-30, newest first.
WITH m AS (
  SELECT o.*, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position
  FROM pos_orders o WHERE CAST(created_at AS DATE) = DATE '2026-06-30'),
c AS (SELECT count(*) AS total FROM m)
SELECT CAST(m.position AS BIGINT) AS position, m.order_number, m.created_at, m.customer_name, m.order_type,
       m.status, m.total AS total_amount, t.table_number, s.full_name AS cashier,
       CAST(c.total AS BIGINT) AS total, CAST(ceil(c.total / 50) AS BIGINT) AS total_pages
FROM m CROSS JOIN c
LEFT JOIN staff s ON s.id = m.created_by
LEFT JOIN dining_tables t ON t.id = m.table_id
WHERE m.position <= 50
