-- Orders formatted for export as of 2026-06-30 21:00.
WITH o AS (SELECT *, date_diff('second', created_at, TIMESTAMP '2026-06-30 21:00:00') AS s FROM pos_orders)
SELECT id,
       'Rp ' || replace(format('{:,}', CAST(round(total, 0) AS BIGINT)), ',', '.') AS total_text,
       strftime(created_at, '%d/%m/%Y %H:%M') AS created_text,
       coalesce(strftime(completed_at, '%d/%m/%Y'), '-') AS completed_text,
       CASE WHEN s < 60 THEN s || ' detik yang lalu'
            WHEN s < 3600 THEN CAST(floor(s / 60) AS BIGINT) || ' menit yang lalu'
            WHEN s < 86400 THEN CAST(floor(s / 3600) AS BIGINT) || ' jam yang lalu'
            WHEN s < 604800 THEN CAST(floor(s / 86400) AS BIGINT) || ' hari yang lalu'
            ELSE strftime(created_at, '%d/%m/%Y %H:%M') END AS age_text
FROM o
