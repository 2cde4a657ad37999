-- Kitchen cards of 2026-06-30 at 21:00 with nested lines.
WITH o AS (
  SELECT * FROM pos_orders WHERE CAST(created_at AS DATE) = DATE '2026-06-30' AND lower(trim(status)) IN ('pending', 'preparing')),
l AS (
  SELECT l.order_id,
         list({'id': l.id, 'menu_item_id': l.menu_item_id, 'name': d.name, 'quantity': l.quantity,
                'notes': l.notes, 'status': l.status, 'preparation_time': d.preparation_time,
                'image_url': d.image_url} ORDER BY l.id) AS items
  FROM (SELECT DISTINCT * FROM pos_order_lines) l LEFT JOIN menu_dishes d ON d.id = l.menu_item_id
  WHERE l.order_id IN (SELECT id FROM o)
  GROUP BY 1)
SELECT o.id, o.order_number, o.status, o.order_type, t.table_number, o.customer_name, o.notes, o.created_at,
       CAST(floor(date_diff('second', o.created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) AS elapsed_time, CAST(floor(date_diff('second', o.created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) > 30 AS is_late,
       coalesce(l.items, []) AS items,
       CAST(row_number() OVER (ORDER BY CASE WHEN lower(trim(o.status)) = 'preparing' THEN 0 ELSE 1 END,
                                        o.created_at, o.id) AS INTEGER) AS position
FROM o LEFT JOIN l ON l.order_id = o.id LEFT JOIN dining_tables t ON t.id = o.table_id
