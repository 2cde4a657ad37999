-- Table deletions: refused without an integer id, for unknown or already deleted tables, or with open orders.
WITH r AS (
  SELECT request_id, "at",
         CASE WHEN coalesce(try(json_type(body)) = 'OBJECT', false)
                   AND regexp_full_match(trim(coalesce(try(json_extract_string(body, '$.id')), '')), '-?[0-9]+')
              THEN CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) END AS table_id
  FROM catalog_requests WHERE lower(trim(target)) = 'tables' AND lower(trim(op)) = 'delete'),
k AS (
  SELECT r.*, EXISTS (SELECT 1 FROM dining_tables t WHERE t.id = r.table_id) AS known,
         (SELECT count(*) FROM pos_orders o WHERE o.table_id = r.table_id
           AND lower(trim(o.status)) IN ('pending', 'preparing', 'ready')) AS open_orders,
         (SELECT count(*) FROM pos_orders o WHERE o.table_id = r.table_id) AS orders,
         row_number() OVER (PARTITION BY r.table_id ORDER BY r."at", r.request_id) AS nth
  FROM r),
d AS (
  SELECT request_id, table_id, orders,
         CASE WHEN table_id IS NULL THEN 'bad_body'
              WHEN NOT known THEN 'unknown_table'
              WHEN open_orders > 0 THEN 'has_open_orders'
              WHEN nth > 1 THEN 'unknown_table' END AS reject_reason
  FROM k)
SELECT request_id, table_id, reject_reason,
       CAST(CASE WHEN reject_reason IS NULL THEN orders ELSE 0 END AS BIGINT) AS orders_detached
FROM d
