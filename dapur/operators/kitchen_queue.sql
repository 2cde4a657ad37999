-- Pending and preparing lines of orders of 2026-06-30 in cooking order.
SELECT l.id, l.order_id, l.menu_item_id, d.name, d.preparation_time, l.quantity, l.status, l.notes,
       o.order_number, t.table_number, o.order_type, o.notes AS order_notes,
       CAST(floor(date_diff('second', o.created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) AS elapsed_time,
       CAST(row_number() OVER (ORDER BY CASE WHEN lower(trim(l.status)) = 'preparing' THEN 0 ELSE 1 END,
                                        o.created_at, l.id) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM pos_order_lines) l
JOIN pos_orders o ON o.id = l.order_id
JOIN menu_dishes d ON d.id = l.menu_item_id
LEFT JOIN dining_tables t ON t.id = o.table_id
WHERE lower(trim(l.status)) IN ('pending', 'preparing') AND CAST(o.created_at AS DATE) = DATE '2026-06-30'
