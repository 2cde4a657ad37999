-- Orders conformed: enums normalised, defaults filled.
SELECT id, order_number, table_id, customer_name, customer_phone, created_by,
       coalesce(replace(lower(trim(order_type)), ' ', '_'), 'dine_in') AS order_type,
       coalesce(replace(lower(trim(status)), ' ', '_'), 'pending') AS status,
       subtotal, tax, coalesce(discount, 0) AS discount, coalesce(service_charge, 0) AS service_charge, total,
       notes, created_at, coalesce(updated_at, created_at) AS updated_at, completed_at
FROM pos_orders
