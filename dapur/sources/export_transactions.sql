-- June 2026 orders in every status as the transactions CSV report.
-- Empty texts read back from CSV as missing, like missing ones.
SELECT nullif(o.order_number, '') AS "Order Number", strftime(o.created_at, '%Y-%m-%d %H:%M:%S') AS "Date Time",
       nullif(o.customer_name, '') AS "Customer", nullif(o.order_type, '') AS "Type", nullif(o.status, '') AS "Status",
       o.subtotal AS "Subtotal", o.tax AS "Tax", o.service_charge AS "Service", o.total AS "Total",
       nullif(t.table_number, '') AS "Table", nullif(s.full_name, '') AS "Cashier"
FROM pos_orders o
LEFT JOIN dining_tables t ON t.id = o.table_id
LEFT JOIN staff s ON s.id = o.created_by
WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
