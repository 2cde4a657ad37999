-- Dashboard of 2026-06-30 at 21:00: figures, 7-day chart, 30-day best sellers, newest orders.
WITH st AS (
  SELECT CAST(count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-06-30') AS BIGINT) AS total_orders,
         CAST(coalesce(sum(total) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'), 0) AS DECIMAL(20,2)) AS revenue,
         CAST(count(*) FILTER (WHERE lower(trim(status)) NOT IN ('completed', 'cancelled')) AS BIGINT) AS active_orders
  FROM pos_orders),
tb AS (
  SELECT CAST(count(*) FILTER (WHERE lower(trim(status)) = 'occupied') AS BIGINT) AS occupied_tables,
         CAST(count(*) AS BIGINT) AS total_tables,
         CAST(CASE WHEN count(*) = 0 THEN 0
              ELSE round(100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'occupied') / count(*)) END AS INTEGER) AS table_occupancy
  FROM dining_tables),
rs AS (
  SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total) AS DECIMAL(20,2)) AS revenue
  FROM pos_orders WHERE CAST(created_at AS DATE) >= DATE '2026-06-23' AND lower(trim(status)) <> 'cancelled' GROUP BY 1),
g AS (
  SELECT l.menu_item_id, sum(l.quantity) AS q, sum(l.subtotal) AS r
  FROM (SELECT DISTINCT id, order_id, menu_item_id, quantity, subtotal FROM pos_order_lines) l JOIN pos_orders o ON o.id = l.order_id
  WHERE CAST(o.created_at AS DATE) >= DATE '2026-05-31' AND lower(trim(o.status)) <> 'cancelled' GROUP BY 1),
tm AS (
  SELECT CAST(row_number() OVER (ORDER BY g.q DESC, d.id) AS INTEGER) AS position, d.id, d.name, d.price,
         CAST(g.q AS BIGINT) AS total_sold, CAST(g.r AS DECIMAL(20,2)) AS revenue
  FROM g JOIN menu_dishes d ON d.id = g.menu_item_id ORDER BY g.q DESC, d.id LIMIT 10),
ro AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position, id, order_number, status,
         total, created_at
  FROM pos_orders ORDER BY created_at DESC, id DESC LIMIT 10)
SELECT st.*, tb.*,
  (SELECT coalesce(list({'date': date, 'orders': orders, 'revenue': revenue} ORDER BY date), []) FROM rs) AS recent_sales,
  (SELECT coalesce(list({'position': position, 'id': id, 'name': name, 'price': price, 'total_sold': total_sold,
                         'revenue': revenue} ORDER BY position), []) FROM tm) AS top_menu,
  (SELECT coalesce(list({'position': position, 'id': id, 'order_number': order_number, 'status': status,
                         'total': total, 'created_at': created_at} ORDER BY position), []) FROM ro) AS recent_orders
FROM st, tb
