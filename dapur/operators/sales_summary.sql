-- One-row sales summary of June 2026 over orders that are not cancelled.
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20,2)) AS subtotal,
       CAST(coalesce(sum(tax), 0) AS DECIMAL(20,2)) AS total_tax,
       CAST(coalesce(sum(service_charge), 0) AS DECIMAL(20,2)) AS total_service
FROM pos_orders
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'
