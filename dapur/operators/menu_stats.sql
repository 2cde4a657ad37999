-- Dish count, available dishes, category count and average price.
SELECT CAST(count(*) AS BIGINT) AS total_items,
       CAST(count(*) FILTER (WHERE coalesce(is_available, true)) AS BIGINT) AS available_items,
       (SELECT CAST(count(*) AS BIGINT) FROM menu_categories) AS total_categories,
       CAST(coalesce(round(avg(price), 2), 0) AS DECIMAL(12,2)) AS average_price
FROM menu_dishes
