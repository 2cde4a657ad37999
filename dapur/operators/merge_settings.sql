-- Settings after the updates to existing keys (last one wins); JSON booleans stored as '1' or '0'.
WITH u AS (
  SELECT request_id, "at", json_extract_string(body, '$.setting_key') AS k,
         CASE WHEN json_type(body, '$.setting_value') = 'BOOLEAN'
              THEN CASE WHEN CAST(json_extract(body, '$.setting_value') AS BOOLEAN) THEN '1' ELSE '0' END
              ELSE json_extract_string(body, '$.setting_value') END AS v
  FROM catalog_requests
  WHERE lower(trim(target)) = 'settings' AND lower(trim(op)) = 'update' AND coalesce(try(json_type(body)) = 'OBJECT', false)),
l AS (SELECT k, v FROM u QUALIFY row_number() OVER (PARTITION BY k ORDER BY "at" DESC, request_id DESC) = 1)
SELECT s.setting_key, CASE WHEN l.k IS NOT NULL THEN l.v ELSE s.setting_value END AS setting_value, s.setting_type,
       (CASE WHEN l.k IS NOT NULL THEN l.v ELSE s.setting_value END) IS DISTINCT FROM s.setting_value AS changed
FROM pos_settings s LEFT JOIN l ON l.k = s.setting_key
