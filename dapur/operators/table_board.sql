-- Every table with its count of active orders of 2026-06-30.
SELECT t.id, t.table_number, t.capacity, t.location, lower(trim(t.status)) AS status,
       CAST((SELECT count(*) FROM pos_orders o WHERE o.table_id = t.id AND CAST(created_at AS DATE) = DATE '2026-06-30'
             AND lower(trim(o.status)) IN ('pending', 'preparing', 'ready')) AS BIGINT) AS active_orders
FROM dining_tables t
