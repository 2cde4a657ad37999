-- Dashboard figures for 2026-06-30 with table occupancy.
WITH o AS (
  SELECT CAST(count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-06-30') AS BIGINT) AS total_orders,
         CAST(coalesce(sum(total) FILTER (WHERE CAST(created_at AS DATE) = DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'), 0)
              AS DECIMAL(20,2)) AS revenue,
         CAST(count(*) FILTER (WHERE lower(trim(status)) NOT IN ('completed', 'cancelled')) AS BIGINT) AS active_orders
  FROM pos_orders),
t AS (SELECT CAST(count(*) FILTER (WHERE lower(trim(status)) = 'occupied') AS BIGINT) AS occupied_tables,
       CAST(count(*) AS BIGINT) AS total_tables,
       CAST(CASE WHEN count(*) = 0 THEN 0
            ELSE round(100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'occupied') / count(*)) END AS INTEGER)
         AS table_occupancy
FROM dining_tables)
SELECT o.*, t.* FROM o, t
