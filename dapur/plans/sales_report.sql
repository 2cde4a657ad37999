-- June 2026 sales summary with the ten best sellers and orders per status nested.
WITH s AS (
  SELECT CAST(count(*) AS BIGINT) AS total_orders,
         CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS total_sales,
         CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20,2)) AS subtotal,
         CAST(coalesce(sum(tax), 0) AS DECIMAL(20,2)) AS total_tax,
         CAST(coalesce(sum(service_charge), 0) AS DECIMAL(20,2)) AS total_service
  FROM pos_orders WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'),
g AS (
  SELECT l.menu_item_id, sum(l.quantity) AS q, sum(l.subtotal) AS r
  FROM (SELECT DISTINCT id, order_id, menu_item_id, quantity, subtotal FROM pos_order_lines) l JOIN pos_orders o ON o.id = l.order_id
  WHERE CAST(o.created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' AND lower(trim(o.status)) <> 'cancelled'
  GROUP BY 1),
t AS (
  SELECT CAST(row_number() OVER (ORDER BY g.q DESC, d.id) AS INTEGER) AS position, d.id, d.name,
         CAST(g.q AS BIGINT) AS total_quantity, CAST(g.r AS DECIMAL(20,2)) AS total_revenue
  FROM g JOIN menu_dishes d ON d.id = g.menu_item_id
  ORDER BY g.q DESC, d.id LIMIT 10),
b AS (
  SELECT replace(lower(trim(status)), ' ', '_') AS status, CAST(count(*) AS BIGINT) AS count
  FROM pos_orders WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY 1)
SELECT s.*,
  (SELECT coalesce(list({'position': position, 'id': id, 'name': name, 'total_quantity': total_quantity,
                         'total_revenue': total_revenue} ORDER BY position), []) FROM t) AS top_items,
  (SELECT coalesce(list({'status': status, 'count': count} ORDER BY status), []) FROM b) AS by_status
FROM s
