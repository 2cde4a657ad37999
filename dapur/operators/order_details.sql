-- Every order with creator, table and its distinct known-dish lines nested by line id.
WITH l AS (
  SELECT l.order_id,
         list({'id': l.id, 'menu_item_id': l.menu_item_id, 'quantity': l.quantity, 'price': l.price,
                'subtotal': l.subtotal, 'status': l.status, 'notes': l.notes, 'menu_name': d.name,
                'menu_price': d.price} ORDER BY l.id) AS items
  FROM (SELECT DISTINCT * FROM pos_order_lines) l JOIN menu_dishes d ON d.id = l.menu_item_id
  GROUP BY l.order_id)
SELECT o.id, o.order_number, o.status, o.order_type, o.customer_name, o.subtotal, o.total, o.created_at,
       s.full_name AS created_by_name, t.table_number, coalesce(l.items, []) AS items
FROM pos_orders o
LEFT JOIN l ON l.order_id = o.id
LEFT JOIN staff s ON s.id = o.created_by
LEFT JOIN dining_tables t ON t.id = o.table_id
