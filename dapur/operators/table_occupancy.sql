-- Occupied tables, all tables and the whole percent occupied.
SELECT CAST(count(*) FILTER (WHERE lower(trim(status)) = 'occupied') AS BIGINT) AS occupied_tables,
       CAST(count(*) AS BIGINT) AS total_tables,
       CAST(CASE WHEN count(*) = 0 THEN 0
            ELSE round(100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'occupied') / count(*)) END AS INTEGER)
         AS table_occupancy
FROM dining_tables
