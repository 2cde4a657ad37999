-- Each order's payment with the lowest id.
SELECT p.order_id, p.id AS payment_id, p.payment_number, p.amount, p.payment_method, p.payment_status,
       p.paid_at, o.order_number, o.total AS order_total
FROM pos_payments p JOIN pos_orders o ON o.id = p.order_id
WHERE p.id = (SELECT min(id) FROM pos_payments q WHERE q.order_id = p.order_id)
