-- Phone and creation-time validity per order.
SELECT id, customer_phone,
       CASE WHEN customer_phone IS NULL THEN NULL
            ELSE regexp_full_match(regexp_replace(customer_phone, '[\s-]', '', 'g'), '(\+62|62|0)[0-9]{9,12}') END AS phone_ok,
       coalesce(created_at IS NOT NULL
                AND try_strptime(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = created_at, false) AS created_at_ok
FROM pos_orders
