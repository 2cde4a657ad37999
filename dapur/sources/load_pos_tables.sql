-- Stored row count and declared column count of the nine tables.
SELECT 'menu_categories' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 8 AS column_count FROM menu_categories
UNION ALL
SELECT 'menu_dishes' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 15 AS column_count FROM menu_dishes
UNION ALL
SELECT 'dining_tables' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 8 AS column_count FROM dining_tables
UNION ALL
SELECT 'staff' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 11 AS column_count FROM staff
UNION ALL
SELECT 'pos_settings' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 7 AS column_count FROM pos_settings
UNION ALL
SELECT 'stock_levels' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 11 AS column_count FROM stock_levels
UNION ALL
SELECT 'pos_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 17 AS column_count FROM pos_orders
UNION ALL
SELECT 'pos_order_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 12 AS column_count FROM pos_order_lines
UNION ALL
SELECT 'pos_payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM pos_payments
