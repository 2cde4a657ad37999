-- Payments of 2026-05-31 to 2026-06-30 with their order's number, customer and total.
SELECT p.id, p.payment_number, p.order_id, p.amount, p.payment_method, p.payment_status, p.paid_at,
       p.created_at, o.order_number, o.customer_name, o.total AS order_total
FROM pos_payments p JOIN pos_orders o ON o.id = p.order_id
WHERE CAST(p.created_at AS DATE) BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
