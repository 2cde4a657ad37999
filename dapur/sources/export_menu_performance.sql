-- June 2026 menu performance as the menu CSV report.
WITH sold AS (
  SELECT l.menu_item_id, sum(l.quantity) AS q, sum(l.subtotal) AS r
  FROM (SELECT DISTINCT id, order_id, menu_item_id, quantity, subtotal FROM pos_order_lines) l
  JOIN pos_orders o ON o.id = l.order_id
  WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    AND lower(trim(o.status)) <> 'cancelled'
  GROUP BY 1)
SELECT nullif(d.name, '') AS "Menu Item", nullif(c.name, '') AS "Category", d.price AS "Price",
       CAST(coalesce(s.q, 0) AS BIGINT) AS "Total Sold", CAST(coalesce(s.r, 0) AS DECIMAL(20,2)) AS "Revenue"
FROM menu_dishes d
LEFT JOIN menu_categories c ON c.id = d.category_id
LEFT JOIN sold s ON s.menu_item_id = d.id
