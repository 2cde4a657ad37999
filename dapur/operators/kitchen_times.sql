-- Daily waiting and cooking times: first change to preparing, then the first to ready from there on.
WITH c AS (SELECT DISTINCT order_id, version, lower(trim(status)) AS status, created_at, changed_at FROM order_changes),
o AS (SELECT order_id, CAST(arg_max(created_at, version) AS DATE) AS date, arg_max(created_at, version) AS created,
             min(changed_at) FILTER (WHERE status = 'preparing') AS started FROM c GROUP BY 1),
f AS (SELECT o.order_id, min(c.changed_at) AS finished FROM o JOIN c USING (order_id)
      WHERE c.status = 'ready' AND c.changed_at >= o.started GROUP BY 1),
t AS (SELECT date, date_diff('second', created, started) AS waited, date_diff('second', started, finished) AS cooked
      FROM o LEFT JOIN f USING (order_id) WHERE started IS NOT NULL)
SELECT date, count(*) AS started_orders, CAST(floor(sum(waited) * 100 / 60.0 / count(*) + 0.5) / 100 AS DECIMAL(12,2)) AS average_wait,
       count(cooked) AS finished_orders,
       CAST(floor(sum(cooked) * 100 / 60.0 / count(cooked) + 0.5) / 100 AS DECIMAL(12,2)) AS average_cooking,
       CAST(floor(quantile_disc(cooked, 0.9) * 100 / 60.0 + 0.5) / 100 AS DECIMAL(12,2)) AS slow_cooking
FROM t GROUP BY date
