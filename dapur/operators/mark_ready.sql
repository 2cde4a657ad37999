-- mark_ready requests: only the first request on a known order can move it, or its preparing lines.
WITH s AS (
  SELECT a.request_id, a.order_id, o.id AS known, lower(trim(o.status)) AS st,
         row_number() OVER (PARTITION BY a.order_id, (o.id IS NOT NULL) ORDER BY a."at", a.request_id) AS nth
  FROM order_actions a LEFT JOIN pos_orders o ON o.id = a.order_id
  WHERE lower(trim(a.action)) = 'mark_ready'),
m AS (SELECT order_id, count(DISTINCT id) AS n FROM pos_order_lines WHERE lower(trim(status)) = 'preparing' GROUP BY 1)
SELECT s.request_id, s.order_id, CASE WHEN s.known IS NULL THEN 'unknown_order' END AS reject_reason,
       coalesce(s.known IS NOT NULL AND s.nth = 1 AND s.st = 'preparing', false) AS order_changed,
       CAST(CASE WHEN s.known IS NOT NULL AND s.nth = 1 THEN coalesce(m.n, 0) ELSE 0 END AS BIGINT) AS lines_changed
FROM s LEFT JOIN m ON m.order_id = s.order_id
