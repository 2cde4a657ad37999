-- Orders whose number, customer name or table number contains 'ra', ignoring case.
SELECT o.id, o.order_number, o.customer_name, t.table_number, o.status, o.created_at
FROM pos_orders o LEFT JOIN dining_tables t ON t.id = o.table_id
WHERE coalesce(contains(lower(o.order_number), 'ra'), false)
   OR coalesce(contains(lower(o.customer_name), 'ra'), false)
   OR coalesce(contains(lower(t.table_number), 'ra'), false)
