-- Dish deletions: refused without an integer id or for unknown or already deleted dishes; lines removed counted.
WITH r AS (
  SELECT request_id, "at",
         CASE WHEN coalesce(try(json_type(body)) = 'OBJECT', false)
                   AND regexp_full_match(trim(coalesce(try(json_extract_string(body, '$.id')), '')), '-?[0-9]+')
              THEN CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) END AS dish_id
  FROM catalog_requests WHERE lower(trim(target)) = 'menu_items' AND lower(trim(op)) = 'delete'),
k AS (
  SELECT r.*, EXISTS (SELECT 1 FROM menu_dishes d WHERE d.id = r.dish_id) AS known,
         row_number() OVER (PARTITION BY r.dish_id ORDER BY r."at", r.request_id) AS nth
  FROM r),
d AS (
  SELECT request_id, dish_id,
         CASE WHEN dish_id IS NULL THEN 'bad_body'
              WHEN NOT known OR nth > 1 THEN 'unknown_dish' END AS reject_reason
  FROM k)
SELECT request_id, dish_id, reject_reason,
       CAST(CASE WHEN reject_reason IS NULL
                 THEN (SELECT count(DISTINCT l.id) FROM pos_order_lines l WHERE l.menu_item_id = d.dish_id)
                 ELSE 0 END AS BIGINT) AS lines_removed
FROM d
