-- Completed payments of June 2026 per day and normalised payment method.
SELECT CAST(created_at AS DATE) AS date, replace(lower(trim(payment_method)), ' ', '_') AS payment_method,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM pos_payments
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
  AND lower(trim(payment_status)) = 'completed'
GROUP BY 1, 2
