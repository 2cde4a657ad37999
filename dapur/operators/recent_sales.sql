-- Sold orders and revenue per day from 2026-06-23 on, with no upper bound.
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM pos_orders
WHERE CAST(created_at AS DATE) >= DATE '2026-06-23' AND lower(trim(status)) <> 'cancelled'
GROUP BY 1
