-- Each order's state as of 2026-06-30 20:00.
SELECT order_id, version, status, total, changed_at
FROM (SELECT DISTINCT order_id, version, status, total, changed_at FROM order_changes
      WHERE changed_at <= TIMESTAMP '2026-06-30 20:00:00')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
