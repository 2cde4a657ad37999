-- Dishes whose name or description contains 'clams', ignoring case.
SELECT d.id, d.name, d.description, c.name AS category_name, d.price
FROM menu_dishes d LEFT JOIN menu_categories c ON c.id = d.category_id
WHERE contains(lower(d.name), 'clams') OR coalesce(contains(lower(d.description), 'clams'), false)
