-- Dish add requests: body, name, category (by id, else by trimmed name ignoring case) and price checked.
WITH r AS (
  SELECT request_id, body, coalesce(try(json_type(body)) = 'OBJECT', false) AS ok
  FROM catalog_requests WHERE lower(trim(target)) = 'menu_items' AND lower(trim(op)) = 'add'),
f AS (
  SELECT request_id, ok,
         CASE WHEN ok THEN nullif(trim(try(json_extract_string(body, '$.name'))), '') END AS name,
         CASE WHEN ok THEN try(json_extract_string(body, '$.category_id')) END AS cid_raw,
         CASE WHEN ok THEN lower(nullif(trim(try(json_extract_string(body, '$.category'))), '')) END AS cname,
         CASE WHEN ok THEN trim(try(json_extract_string(body, '$.price'))) END AS praw,
         CASE WHEN ok THEN try(json_extract_string(body, '$.is_available')) END AS avail
  FROM r),
names AS (SELECT lower(trim(name)) AS cname, min(id) AS id FROM menu_categories GROUP BY 1),
j AS (
  SELECT f.*,
         CASE WHEN cid_raw IS NOT NULL
              THEN (SELECT c.id FROM menu_categories c
                    WHERE regexp_full_match(trim(f.cid_raw), '-?[0-9]+') AND c.id = CAST(trim(f.cid_raw) AS BIGINT))
              ELSE (SELECT n.id FROM names n WHERE n.cname = f.cname) END AS category_id,
         CASE WHEN regexp_full_match(praw, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(praw AS DECIMAL(12,2)) END AS p
  FROM f)
SELECT request_id,
       CASE WHEN NOT ok THEN 'bad_body' WHEN name IS NULL THEN 'missing_name'
            WHEN category_id IS NULL THEN 'unknown_category' WHEN p IS NULL OR p < 0 THEN 'bad_price' END AS reject_reason,
       name, category_id, CAST(p AS DECIMAL(10,2)) AS price,
       CASE WHEN avail IS NULL THEN true ELSE TRY_CAST(avail AS BOOLEAN) END AS is_available
FROM j
