-- Every dish with units and revenue from sold June 2026 orders.
WITH sold AS (
  SELECT l.menu_item_id, sum(l.quantity) AS q, sum(l.subtotal) AS r
  FROM (SELECT DISTINCT id, order_id, menu_item_id, quantity, subtotal FROM pos_order_lines) l JOIN pos_orders o ON o.id = l.order_id
  WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    AND lower(trim(o.status)) <> 'cancelled'
  GROUP BY 1)
SELECT d.id, d.name, c.name AS category,
       CAST(coalesce(s.q, 0) AS BIGINT) AS total_sold,
       CAST(coalesce(s.r, 0) AS DECIMAL(20,2)) AS revenue,
       d.price,
       CAST(row_number() OVER (ORDER BY coalesce(s.q, 0) DESC, d.id) AS INTEGER) AS position
FROM menu_dishes d
LEFT JOIN menu_categories c ON c.id = d.category_id
LEFT JOIN sold s ON s.menu_item_id = d.id
