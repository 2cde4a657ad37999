-- Ten best-selling dishes of June 2026 by units.
WITH g AS (
  SELECT l.menu_item_id, sum(l.quantity) AS q, sum(l.subtotal) AS r
  FROM (SELECT DISTINCT id, order_id, menu_item_id, quantity, subtotal FROM pos_order_lines) l JOIN pos_orders o ON o.id = l.order_id
  WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND lower(trim(o.status)) <> 'cancelled'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY g.q DESC, d.id) AS INTEGER) AS position, d.id, d.name,
       CAST(g.q AS BIGINT) AS total_quantity, CAST(g.r AS DECIMAL(20,2)) AS total_revenue
FROM g JOIN menu_dishes d ON d.id = g.menu_item_id
ORDER BY g.q DESC, d.id
LIMIT 10
