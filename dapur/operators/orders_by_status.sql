-- Orders of June 2026 per normalised status.
SELECT replace(lower(trim(status)), ' ', '_') AS status, CAST(count(*) AS BIGINT) AS count
FROM pos_orders
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
GROUP BY 1
