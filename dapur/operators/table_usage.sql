-- Tables in use per day, judged anew at every moment at which an order begins or ends.
WITH s AS (
  SELECT table_id, greatest(created_at, d) AS a, least(completed_at, d + INTERVAL 1 DAY) AS b, CAST(d AS DATE) AS date
  FROM (SELECT table_id, created_at, completed_at,
               unnest(generate_series(date_trunc('day', created_at), date_trunc('day', completed_at), INTERVAL 1 DAY)) AS d
        FROM pos_orders WHERE table_id IS NOT NULL AND completed_at > created_at)
  WHERE greatest(created_at, d) < least(completed_at, d + INTERVAL 1 DAY)),
e AS (SELECT date, a AS t FROM s UNION SELECT date, b FROM s),
i AS (SELECT date, t, lead(t) OVER (PARTITION BY date ORDER BY t) AS until FROM e),
k AS (SELECT i.date, i.t, i.until, count(DISTINCT s.table_id) AS taken
      FROM i JOIN s ON s.date = i.date AND s.a <= i.t AND s.b > i.t GROUP BY 1, 2, 3)
SELECT date, (SELECT count(DISTINCT table_id) FROM s WHERE s.date = k.date) AS tables_used,
       CAST(floor(sum(taken * date_diff('second', t, until)) * 100 / 60.0 + 0.5) / 100 AS DECIMAL(20,2)) AS busy_minutes,
       max(taken) AS peak_tables, arg_max(t, (taken, -epoch(t))) AS peak_at
FROM k GROUP BY date
