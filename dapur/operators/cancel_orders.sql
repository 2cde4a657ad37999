-- Cancel requests: unknown orders refused; accepted ones free the order's table.
SELECT a.request_id, a.order_id, CASE WHEN o.id IS NULL THEN 'unknown_order' END AS reject_reason,
       CASE WHEN o.id IS NOT NULL THEN o.table_id END AS freed_table
FROM order_actions a LEFT JOIN pos_orders o ON o.id = a.order_id
WHERE lower(trim(a.action)) = 'cancel'
