-- Orders whose subtotal disagrees with their lines or whose total with its parts.
WITH l AS (SELECT order_id, sum(subtotal) AS s FROM (SELECT DISTINCT id, order_id, subtotal FROM pos_order_lines) GROUP BY 1),
r AS (
  SELECT o.id AS order_id, o.subtotal,
         CAST(coalesce(l.s, 0) AS DECIMAL(20,2)) AS line_subtotal,
         CAST(coalesce(o.subtotal, 0) - coalesce(l.s, 0) AS DECIMAL(20,2)) AS subtotal_diff,
         CAST(coalesce(o.total, 0) - (coalesce(o.subtotal, 0) + coalesce(o.tax, 0) + coalesce(o.service_charge, 0))
              AS DECIMAL(20,2)) AS parts_diff
  FROM pos_orders o LEFT JOIN l ON l.order_id = o.id)
SELECT * FROM r WHERE subtotal_diff <> 0 OR parts_diff <> 0
