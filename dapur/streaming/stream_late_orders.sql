-- Orders still pending or preparing at created_at + 31 minutes, judged by the changes made by then.
WITH c AS (
  SELECT DISTINCT order_id, version, status, created_at, changed_at FROM order_changes
  WHERE changed_at <= created_at + INTERVAL 31 MINUTE),
s AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT order_id, created_at, created_at + INTERVAL 31 MINUTE AS late_at, status AS status_at_late
FROM s WHERE lower(trim(status)) IN ('pending', 'preparing')
