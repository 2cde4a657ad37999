-- Sold orders and revenue per day of June 2026.
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM pos_orders
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'
GROUP BY 1
