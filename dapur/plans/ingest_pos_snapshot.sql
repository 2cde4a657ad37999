-- Rows read and written per table: exact repeats of order lines and change-log rows collapse.
SELECT 'menu_categories' AS table_name, CAST((SELECT count(*) FROM menu_categories) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM menu_categories) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM menu_categories) - (SELECT count(*) FROM menu_categories) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'menu_dishes' AS table_name, CAST((SELECT count(*) FROM menu_dishes) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM menu_dishes) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM menu_dishes) - (SELECT count(*) FROM menu_dishes) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'dining_tables' AS table_name, CAST((SELECT count(*) FROM dining_tables) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM dining_tables) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM dining_tables) - (SELECT count(*) FROM dining_tables) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'staff' AS table_name, CAST((SELECT count(*) FROM staff) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM staff) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM staff) - (SELECT count(*) FROM staff) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'pos_settings' AS table_name, CAST((SELECT count(*) FROM pos_settings) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM pos_settings) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM pos_settings) - (SELECT count(*) FROM pos_settings) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'stock_levels' AS table_name, CAST((SELECT count(*) FROM stock_levels) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM stock_levels) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM stock_levels) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'pos_orders' AS table_name, CAST((SELECT count(*) FROM pos_orders) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM pos_orders) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM pos_orders) - (SELECT count(*) FROM pos_orders) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'pos_order_lines' AS table_name, CAST((SELECT count(*) FROM pos_order_lines) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM pos_order_lines)) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM pos_order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_order_lines)) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'pos_payments' AS table_name, CAST((SELECT count(*) FROM pos_payments) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM pos_payments) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM pos_payments) - (SELECT count(*) FROM pos_payments) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'order_changes' AS table_name, CAST((SELECT count(*) FROM order_changes) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, version FROM order_changes)) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM order_changes) - (SELECT count(*) FROM (SELECT DISTINCT order_id, version FROM order_changes)) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'order_actions' AS table_name, CAST((SELECT count(*) FROM order_actions) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM order_actions) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM order_actions) - (SELECT count(*) FROM order_actions) AS BIGINT) AS duplicates_removed
UNION ALL
SELECT 'catalog_requests' AS table_name, CAST((SELECT count(*) FROM catalog_requests) AS BIGINT) AS rows_in, CAST((SELECT count(*) FROM catalog_requests) AS BIGINT) AS rows_out, CAST((SELECT count(*) FROM catalog_requests) - (SELECT count(*) FROM catalog_requests) AS BIGINT) AS duplicates_removed
