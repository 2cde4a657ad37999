-- Sold orders, revenue and average ticket per hour of the day in June 2026.
SELECT CAST(hour(created_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue, CAST(round(sum(total) / count(*), 2) AS DECIMAL(20,2)) AS average_ticket
FROM pos_orders
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'
GROUP BY 1
