-- All dishes with their category name in menu order.
SELECT d.id, d.category_id, c.name AS category_name, d.name, d.description, d.price,
       coalesce(d.is_available, true) AS is_available, d.preparation_time,
       CAST(row_number() OVER (ORDER BY lower(c.name) NULLS FIRST, lower(d.name) NULLS FIRST, d.id) AS INTEGER) AS position
FROM menu_dishes d LEFT JOIN menu_categories c ON c.id = d.category_id
