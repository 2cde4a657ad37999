-- Kitchen counters of 2026-06-30 at 21:00.
SELECT CAST(count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE lower(trim(status)) = 'preparing') AS BIGINT) AS preparing,
       CAST(count(*) FILTER (WHERE lower(trim(status)) = 'ready') AS BIGINT) AS ready,
       CAST(count(*) FILTER (WHERE lower(trim(status)) IN ('pending', 'preparing')
                              AND CAST(floor(date_diff('second', created_at, TIMESTAMP '2026-06-30 21:00:00') / 60) AS BIGINT) > 30) AS BIGINT) AS late
FROM pos_orders WHERE CAST(created_at AS DATE) = DATE '2026-06-30'
