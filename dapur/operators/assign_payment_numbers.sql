-- Payment numbers of the accepted payment requests, per day after the day's existing payments.
WITH p AS (
  SELECT a.*, o.id AS known_id, o.total AS order_total
  FROM order_actions a LEFT JOIN pos_orders o ON o.id = a.order_id
  WHERE lower(trim(a.action)) = 'pay'),
d AS (
  SELECT request_id, order_id, "at",
         CASE WHEN order_id IS NULL OR amount IS NULL OR payment_method IS NULL OR trim(payment_method) = ''
                THEN 'missing_fields'
              WHEN known_id IS NULL THEN 'unknown_order'
              WHEN lower(trim(payment_method)) NOT IN ('cash', 'card', 'qr_code', 'transfer') THEN 'bad_method'
              WHEN abs(amount - order_total) > 0.01 THEN 'amount_mismatch' END AS reject_reason
  FROM p),
base AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM pos_payments GROUP BY 1),
ranked AS (
  SELECT d.*, row_number() OVER (PARTITION BY CAST("at" AS DATE), (reject_reason IS NULL) ORDER BY "at", request_id) AS k
  FROM d)
SELECT r.request_id,
       'PAY-' || strftime(r."at", '%Y%m%d') || '-' || printf('%04d', coalesce(b.n, 0) + r.k) AS payment_number
FROM ranked r LEFT JOIN base b ON b.day = CAST(r."at" AS DATE)
WHERE r.reject_reason IS NULL
