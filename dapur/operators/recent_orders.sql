-- The ten newest orders with table number and cashier.
WITH m AS (SELECT o.*, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM pos_orders o)
SELECT CAST(m.position AS INTEGER) AS position, m.id, m.order_number, m.customer_name, m.status, m.total,
       m.created_at, t.table_number, s.full_name AS cashier
FROM m LEFT JOIN dining_tables t ON t.id = m.table_id LEFT JOIN staff s ON s.id = m.created_by
WHERE m.position <= 10
