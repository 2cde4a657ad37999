-- Order patches on known orders: last non-null value per field; closing statuses stamp completed_at.
WITH u AS (
  SELECT a.* FROM order_actions a JOIN pos_orders o ON o.id = a.order_id
  WHERE lower(trim(a.action)) = 'update'),
g AS (
  SELECT DISTINCT order_id,
         last_value(status IGNORE NULLS) OVER w AS new_status,
         last_value(customer_name IGNORE NULLS) OVER w AS new_customer_name,
         last_value(customer_phone IGNORE NULLS) OVER w AS new_customer_phone,
         last_value(notes IGNORE NULLS) OVER w AS new_notes,
         max("at") FILTER (WHERE replace(lower(trim(status)), ' ', '_') IN ('completed', 'cancelled')) OVER w AS closed_at
  FROM u
  WINDOW w AS (PARTITION BY order_id ORDER BY "at", request_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT g.order_id, replace(lower(trim(coalesce(g.new_status, o.status))), ' ', '_') AS status,
       coalesce(g.new_customer_name, o.customer_name) AS customer_name,
       coalesce(g.new_customer_phone, o.customer_phone) AS customer_phone,
       coalesce(g.new_notes, o.notes) AS notes,
       coalesce(g.closed_at, o.completed_at) AS completed_at,
       CASE WHEN g.closed_at IS NOT NULL THEN o.table_id END AS freed_table
FROM g JOIN pos_orders o ON o.id = g.order_id
