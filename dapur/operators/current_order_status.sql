-- Latest version of every order in the change log.
SELECT order_id, version, status, total, created_at, changed_at
FROM (SELECT DISTINCT order_id, version, status, total, created_at, changed_at FROM order_changes)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
