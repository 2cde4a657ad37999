-- Violations of the source database's write rules, one row per table and rule.
SELECT 'menu_categories' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM menu_categories
UNION ALL
SELECT 'menu_categories' AS table_name, 'not_null:name' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM menu_categories
UNION ALL
SELECT 'menu_categories', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM menu_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'menu_dishes' AS table_name, 'not_null:category_id' AS rule, CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS violations FROM menu_dishes
UNION ALL
SELECT 'menu_dishes' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM menu_dishes
UNION ALL
SELECT 'menu_dishes' AS table_name, 'not_null:name' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM menu_dishes
UNION ALL
SELECT 'menu_dishes' AS table_name, 'not_null:price' AS rule, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS violations FROM menu_dishes
UNION ALL
SELECT 'menu_dishes', 'enum:spicy_level', CAST(count(*) FILTER (WHERE spicy_level IS NOT NULL AND spicy_level NOT IN ('none', 'mild', 'medium', 'hot', 'very_hot')) AS BIGINT) FROM menu_dishes
UNION ALL
SELECT 'menu_dishes', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM menu_dishes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'dining_tables' AS table_name, 'not_null:capacity' AS rule, CAST(count(*) FILTER (WHERE capacity IS NULL) AS BIGINT) AS violations FROM dining_tables
UNION ALL
SELECT 'dining_tables' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM dining_tables
UNION ALL
SELECT 'dining_tables' AS table_name, 'not_null:table_number' AS rule, CAST(count(*) FILTER (WHERE table_number IS NULL) AS BIGINT) AS violations FROM dining_tables
UNION ALL
SELECT 'dining_tables', 'enum:status', CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('available', 'occupied', 'reserved', 'maintenance')) AS BIGINT) FROM dining_tables
UNION ALL
SELECT 'dining_tables', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dining_tables WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'dining_tables', 'unique:table_number', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dining_tables WHERE table_number IS NOT NULL GROUP BY table_number HAVING count(*) > 1)
UNION ALL
SELECT 'staff' AS table_name, 'not_null:email' AS rule, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS violations FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'not_null:full_name' AS rule, CAST(count(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS violations FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'not_null:role' AS rule, CAST(count(*) FILTER (WHERE role IS NULL) AS BIGINT) AS violations FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'not_null:username' AS rule, CAST(count(*) FILTER (WHERE username IS NULL) AS BIGINT) AS violations FROM staff
UNION ALL
SELECT 'staff', 'enum:role', CAST(count(*) FILTER (WHERE role IS NOT NULL AND role NOT IN ('cashier', 'admin', 'kitchen', 'waiter')) AS BIGINT) FROM staff
UNION ALL
SELECT 'staff', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM staff WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'staff', 'unique:username', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM staff WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1)
UNION ALL
SELECT 'staff', 'unique:email', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM staff WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'pos_settings' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM pos_settings
UNION ALL
SELECT 'pos_settings' AS table_name, 'not_null:setting_key' AS rule, CAST(count(*) FILTER (WHERE setting_key IS NULL) AS BIGINT) AS violations FROM pos_settings
UNION ALL
SELECT 'pos_settings', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM pos_settings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'pos_settings', 'unique:setting_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM pos_settings WHERE setting_key IS NOT NULL GROUP BY setting_key HAVING count(*) > 1)
UNION ALL
SELECT 'stock_levels' AS table_name, 'not_null:current_stock' AS rule, CAST(count(*) FILTER (WHERE current_stock IS NULL) AS BIGINT) AS violations FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'not_null:item_name' AS rule, CAST(count(*) FILTER (WHERE item_name IS NULL) AS BIGINT) AS violations FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'not_null:minimum_stock' AS rule, CAST(count(*) FILTER (WHERE minimum_stock IS NULL) AS BIGINT) AS violations FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'not_null:unit' AS rule, CAST(count(*) FILTER (WHERE unit IS NULL) AS BIGINT) AS violations FROM stock_levels
UNION ALL
SELECT 'stock_levels', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM stock_levels WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'pos_orders' AS table_name, 'not_null:created_at' AS rule, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS violations FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'not_null:order_number' AS rule, CAST(count(*) FILTER (WHERE order_number IS NULL) AS BIGINT) AS violations FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'not_null:status' AS rule, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS violations FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'not_null:subtotal' AS rule, CAST(count(*) FILTER (WHERE subtotal IS NULL) AS BIGINT) AS violations FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'not_null:tax' AS rule, CAST(count(*) FILTER (WHERE tax IS NULL) AS BIGINT) AS violations FROM pos_orders
UNION ALL
SELECT 'pos_orders' AS table_name, 'not_null:total' AS rule, CAST(count(*) FILTER (WHERE total IS NULL) AS BIGINT) AS violations FROM pos_orders
UNION ALL
SELECT 'pos_orders', 'enum:status', CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'preparing', 'ready', 'served', 'completed', 'cancelled')) AS BIGINT) FROM pos_orders
UNION ALL
SELECT 'pos_orders', 'enum:order_type', CAST(count(*) FILTER (WHERE order_type IS NOT NULL AND order_type NOT IN ('dine_in', 'takeaway', 'delivery')) AS BIGINT) FROM pos_orders
UNION ALL
SELECT 'pos_orders', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM pos_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'pos_orders', 'unique:order_number', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM pos_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1)
UNION ALL
SELECT 'pos_order_lines' AS table_name, 'not_null:created_at' AS rule, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS violations FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines' AS table_name, 'not_null:menu_item_id' AS rule, CAST(count(*) FILTER (WHERE menu_item_id IS NULL) AS BIGINT) AS violations FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines' AS table_name, 'not_null:order_id' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines' AS table_name, 'not_null:price' AS rule, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS violations FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines' AS table_name, 'not_null:quantity' AS rule, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines' AS table_name, 'not_null:subtotal' AS rule, CAST(count(*) FILTER (WHERE subtotal IS NULL) AS BIGINT) AS violations FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines', 'enum:status', CAST(count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'preparing', 'ready', 'served')) AS BIGINT) FROM pos_order_lines
UNION ALL
SELECT 'pos_order_lines', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM pos_order_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'pos_payments' AS table_name, 'not_null:amount' AS rule, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS violations FROM pos_payments
UNION ALL
SELECT 'pos_payments' AS table_name, 'not_null:created_at' AS rule, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS violations FROM pos_payments
UNION ALL
SELECT 'pos_payments' AS table_name, 'not_null:id' AS rule, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM pos_payments
UNION ALL
SELECT 'pos_payments' AS table_name, 'not_null:order_id' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations FROM pos_payments
UNION ALL
SELECT 'pos_payments' AS table_name, 'not_null:payment_method' AS rule, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS violations FROM pos_payments
UNION ALL
SELECT 'pos_payments' AS table_name, 'not_null:payment_number' AS rule, CAST(count(*) FILTER (WHERE payment_number IS NULL) AS BIGINT) AS violations FROM pos_payments
UNION ALL
SELECT 'pos_payments', 'enum:payment_method', CAST(count(*) FILTER (WHERE payment_method IS NOT NULL AND payment_method NOT IN ('cash', 'card', 'qr_code', 'transfer')) AS BIGINT) FROM pos_payments
UNION ALL
SELECT 'pos_payments', 'enum:payment_status', CAST(count(*) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('pending', 'completed', 'failed', 'refunded')) AS BIGINT) FROM pos_payments
UNION ALL
SELECT 'pos_payments', 'unique:id', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM pos_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'pos_payments', 'unique:payment_number', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM pos_payments WHERE payment_number IS NOT NULL GROUP BY payment_number HAVING count(*) > 1)
UNION ALL
SELECT 'menu_dishes', 'orphan:category_id', CAST(count(*) AS BIGINT) FROM menu_dishes x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_categories y WHERE y.id = x.category_id)
UNION ALL
SELECT 'pos_order_lines', 'orphan:order_id', CAST(count(*) AS BIGINT) FROM pos_order_lines x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pos_orders y WHERE y.id = x.order_id)
UNION ALL
SELECT 'pos_order_lines', 'orphan:menu_item_id', CAST(count(*) AS BIGINT) FROM pos_order_lines x WHERE x.menu_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_dishes y WHERE y.id = x.menu_item_id)
UNION ALL
SELECT 'pos_order_lines', 'orphan:prepared_by', CAST(count(*) AS BIGINT) FROM pos_order_lines x WHERE x.prepared_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff y WHERE y.id = x.prepared_by)
UNION ALL
SELECT 'pos_orders', 'orphan:table_id', CAST(count(*) AS BIGINT) FROM pos_orders x WHERE x.table_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dining_tables y WHERE y.id = x.table_id)
UNION ALL
SELECT 'pos_orders', 'orphan:created_by', CAST(count(*) AS BIGINT) FROM pos_orders x WHERE x.created_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff y WHERE y.id = x.created_by)
UNION ALL
SELECT 'pos_payments', 'orphan:order_id', CAST(count(*) AS BIGINT) FROM pos_payments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pos_orders y WHERE y.id = x.order_id)
