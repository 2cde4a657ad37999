-- Each category with its dish count and available dish count.
SELECT c.id, c.name,
       CAST(count(d.id) AS BIGINT) AS item_count,
       CAST(count(d.id) FILTER (WHERE coalesce(d.is_available, true)) AS BIGINT) AS available_count
FROM menu_categories c LEFT JOIN menu_dishes d ON d.category_id = c.id
GROUP BY c.id, c.name
