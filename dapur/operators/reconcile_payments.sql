-- Settlement issues per order, and payments of unknown orders.
WITH p AS (
  SELECT order_id,
         count(*) FILTER (WHERE lower(trim(payment_status)) = 'completed') AS paid,
         coalesce(sum(amount) FILTER (WHERE lower(trim(payment_status)) = 'completed'), 0) AS paid_amount
  FROM pos_payments GROUP BY 1),
j AS (
  SELECT coalesce(o.id, p.order_id) AS order_id, o.id IS NOT NULL AS known, lower(trim(o.status)) AS status,
         o.total, CAST(coalesce(p.paid, 0) AS BIGINT) AS paid,
         CAST(coalesce(p.paid_amount, 0) AS DECIMAL(20,2)) AS paid_amount
  FROM pos_orders o FULL OUTER JOIN p ON p.order_id = o.id)
SELECT order_id, 'unpaid_completed' AS issue, total, paid, paid_amount FROM j WHERE known AND status = 'completed' AND paid = 0
UNION ALL SELECT order_id, 'paid_cancelled', total, paid, paid_amount FROM j WHERE known AND status = 'cancelled' AND paid > 0
UNION ALL SELECT order_id, 'multiple_payments', total, paid, paid_amount FROM j WHERE known AND paid > 1
UNION ALL SELECT order_id, 'amount_mismatch', total, paid, paid_amount FROM j WHERE known AND paid > 0 AND abs(paid_amount - total) > 0.01
UNION ALL SELECT order_id, 'unknown_order', total, paid, paid_amount FROM j WHERE NOT known
