-- Sold orders, revenue and average ticket per order taker in June 2026.
WITH g AS (
  SELECT created_by, count(*) AS n, sum(total) AS r FROM pos_orders
  WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'
  GROUP BY 1)
SELECT g.created_by AS staff_id, s.full_name, s.role, CAST(g.n AS BIGINT) AS orders, CAST(g.r AS DECIMAL(20,2)) AS revenue,
       CAST(round(g.r / g.n, 2) AS DECIMAL(20,2)) AS average_ticket
FROM g LEFT JOIN staff s ON s.id = g.created_by
