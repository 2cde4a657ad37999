-- Items of the parseable create requests merged per dish: quantities add, the first item's price and notes stay.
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
  FROM i GROUP BY request_id, menu_item_id)
SELECT * FROM m
