-- Category deletions: refused without an integer id, for unknown or already deleted categories, or with dishes.
WITH r AS (
  SELECT request_id, "at",
         CASE WHEN coalesce(try(json_type(body)) = 'OBJECT', false)
                   AND regexp_full_match(trim(coalesce(try(json_extract_string(body, '$.id')), '')), '-?[0-9]+')
              THEN CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) END AS category_id
  FROM catalog_requests WHERE lower(trim(target)) = 'categories' AND lower(trim(op)) = 'delete'),
k AS (
  SELECT r.*, CAST((SELECT count(*) FROM menu_dishes d WHERE d.category_id = r.category_id) AS BIGINT) AS item_count,
         EXISTS (SELECT 1 FROM menu_categories c WHERE c.id = r.category_id) AS known,
         row_number() OVER (PARTITION BY r.category_id ORDER BY r."at", r.request_id) AS nth
  FROM r)
SELECT request_id, category_id,
       CASE WHEN category_id IS NULL THEN 'bad_body'
            WHEN NOT known THEN 'unknown_category'
            WHEN item_count > 0 THEN 'has_items'
            WHEN nth > 1 THEN 'unknown_category' END AS reject_reason,
       item_count
FROM k
