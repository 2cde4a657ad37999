-- Units, revenue and revenue share per category over sold June 2026 orders.
WITH l AS (
  SELECT d.category_id, l.quantity, l.subtotal
  FROM (SELECT DISTINCT id, order_id, menu_item_id, quantity, subtotal FROM pos_order_lines) l
  JOIN pos_orders o ON o.id = l.order_id
  JOIN menu_dishes d ON d.id = l.menu_item_id
  WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
    AND lower(trim(o.status)) <> 'cancelled'),
g AS (SELECT category_id, sum(quantity) AS q, sum(subtotal) AS r FROM l GROUP BY 1)
SELECT g.category_id, c.name AS category, CAST(g.q AS BIGINT) AS quantity,
       CAST(g.r AS DECIMAL(20,2)) AS revenue,
       CAST(CASE WHEN sum(g.r) OVER () = 0 THEN 0 ELSE round(100 * g.r / sum(g.r) OVER (), 2) END AS DECIMAL(7,2)) AS share
FROM g LEFT JOIN menu_categories c ON c.id = g.category_id
