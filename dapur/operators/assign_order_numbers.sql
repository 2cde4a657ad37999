-- Order numbers for the accepted create requests, per day after the day's highest numeric suffix.
WITH c AS (
  SELECT request_id, body FROM order_actions
  WHERE lower(trim(action)) = 'create' AND coalesce(try(json_type(body)) = 'OBJECT', false)
    AND coalesce(trim(try(json_extract_string(body, '$.order_type'))), '') <> ''
    AND coalesce(try(json_type(body, '$.items')) = 'ARRAY' AND try(json_array_length(body, '$.items')) > 0, false)),
i AS (
  SELECT request_id, CAST(u.pos AS INTEGER) AS pos,
         try(CAST(json_extract_string(u.item, '$.menu_item_id') AS BIGINT)) AS menu_item_id,
         try(CAST(json_extract_string(u.item, '$.quantity') AS INTEGER)) AS quantity,
         try(CAST(json_extract_string(u.item, '$.price') AS DECIMAL(10,2))) AS price,
         json_extract_string(u.item, '$.notes') AS notes
  FROM c, unnest(CAST(json_extract(body, '$.items') AS JSON[])) WITH ORDINALITY AS u(item, pos)),
m AS (
  SELECT request_id, menu_item_id,
         CAST(sum(CASE WHEN quantity IS NULL OR quantity = 0 THEN 1 ELSE quantity END) AS INTEGER) AS quantity,
         arg_min_null(price, pos) AS price, arg_min_null(notes, pos) AS notes, CAST(min(pos) AS INTEGER) AS first_position
  FROM i GROUP BY request_id, menu_item_id),
a AS (
  SELECT request_id, "at", body, coalesce(try(json_type(body)) = 'OBJECT', false) AS is_obj
  FROM order_actions WHERE lower(trim(action)) = 'create'),
r AS (
  SELECT request_id, "at", CAST("at" AS DATE) AS day,
         CASE WHEN is_obj THEN replace(lower(trim(try(json_extract_string(body, '$.order_type')))), ' ', '_') END AS order_type,
         CASE WHEN is_obj THEN try(CAST(json_extract_string(body, '$.table_id') AS BIGINT)) END AS table_id,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN coalesce(trim(try(json_extract_string(body, '$.order_type'))), '') = '' THEN 'missing_order_type'
              WHEN NOT coalesce(try(json_type(body, '$.items')) = 'ARRAY' AND try(json_array_length(body, '$.items')) > 0, false)
                THEN 'missing_items' END AS parse_reason
  FROM a),
lines AS (
  SELECT request_id, count(*) AS n,
         count(*) FILTER (WHERE menu_item_id IS NULL OR menu_item_id NOT IN (SELECT id FROM menu_dishes)) AS unknown
  FROM m GROUP BY 1),
money AS (SELECT request_id, sum(price * quantity) AS sub FROM m GROUP BY 1),
base AS (
  SELECT TRY_CAST(strptime(regexp_extract(order_number, '^ORD-([0-9]{8})-([0-9]+)$', 1), '%Y%m%d') AS DATE) AS day,
         max(TRY_CAST(regexp_extract(order_number, '^ORD-([0-9]{8})-([0-9]+)$', 2) AS BIGINT)) AS n
  FROM pos_orders WHERE regexp_full_match(order_number, 'ORD-[0-9]{8}-[0-9]+') GROUP BY 1),
d AS (
  SELECT r.request_id, r."at", r.day,
         CASE WHEN r.parse_reason IS NOT NULL THEN r.parse_reason
              WHEN r.order_type NOT IN ('dine_in', 'takeaway', 'delivery') THEN 'bad_order_type'
              WHEN lines.unknown > 0 THEN 'unknown_dish'
              WHEN r.table_id IS NOT NULL AND r.table_id NOT IN (SELECT id FROM dining_tables) THEN 'unknown_table'
         END AS reject_reason,
         lines.n, money.sub
  FROM r LEFT JOIN lines ON lines.request_id = r.request_id LEFT JOIN money ON money.request_id = r.request_id),
numbered AS (
  SELECT d.request_id,
         'ORD-' || strftime(d."at", '%Y%m%d') || '-' ||
         printf('%04d', coalesce(base.n, 0) + row_number() OVER (PARTITION BY d.day ORDER BY d."at", d.request_id)) AS order_number
  FROM d LEFT JOIN base ON base.day = d.day WHERE d.reject_reason IS NULL)
SELECT request_id, order_number FROM numbered
