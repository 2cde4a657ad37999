-- Visits, spending and favourite dish of each named customer over the year.
WITH o AS (
  SELECT id, lower(trim(customer_name)) AS customer, total, created_at FROM pos_orders
  WHERE lower(trim(status)) <> 'cancelled' AND trim(customer_name) <> ''
    AND CAST(created_at AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'),
l AS (SELECT DISTINCT id, order_id, menu_item_id, quantity FROM pos_order_lines WHERE menu_item_id IN (SELECT id FROM menu_dishes)),
u AS (SELECT customer, menu_item_id, sum(quantity) AS units FROM o JOIN l ON l.order_id = o.id GROUP BY 1, 2),
f AS (SELECT customer, menu_item_id FROM u QUALIFY row_number() OVER (PARTITION BY customer ORDER BY units DESC, menu_item_id) = 1),
v AS (SELECT customer, count(*) AS orders, CAST(sum(total) AS DECIMAL(20,2)) AS total_spent, min(created_at) AS first_order_at,
             max(created_at) AS last_order_at FROM o GROUP BY 1)
SELECT customer, orders, total_spent, CAST(floor(total_spent * 100 / orders + 0.5) / 100 AS DECIMAL(20,2)) AS average_order,
       first_order_at, last_order_at, menu_item_id AS favourite_dish_id
FROM v LEFT JOIN f USING (customer)
