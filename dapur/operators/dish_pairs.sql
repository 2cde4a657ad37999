-- Menu dishes that orders hold together, with the lift over chance.
WITH h AS (
  SELECT DISTINCT l.order_id, l.menu_item_id AS dish FROM pos_order_lines l JOIN pos_orders o ON o.id = l.order_id
  WHERE lower(trim(o.status)) <> 'cancelled' AND CAST(o.created_at AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
    AND l.menu_item_id IN (SELECT id FROM menu_dishes)),
n AS (SELECT dish, count(*) AS orders FROM h GROUP BY 1),
p AS (SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.dish < b.dish GROUP BY 1, 2)
SELECT dish_a, dish_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM h) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM p JOIN n a ON a.dish = dish_a JOIN n b ON b.dish = dish_b
