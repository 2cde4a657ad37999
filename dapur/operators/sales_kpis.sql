-- KPIs of June 2026 against May 2026 (the preceding 30 days).
WITH s AS (
  SELECT * FROM pos_orders
  WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-05-02' AND DATE '2026-06-30' AND lower(trim(status)) <> 'cancelled'),
a AS (
  SELECT count(*) FILTER (WHERE CAST(created_at AS DATE) >= DATE '2026-06-01') AS n,
         coalesce(sum(total) FILTER (WHERE CAST(created_at AS DATE) >= DATE '2026-06-01'), 0) AS cur,
         coalesce(sum(total) FILTER (WHERE CAST(created_at AS DATE) < DATE '2026-06-01'), 0) AS prev,
         count(DISTINCT CASE WHEN CAST(created_at AS DATE) >= DATE '2026-06-01' AND trim(customer_name) <> ''
                             THEN lower(trim(customer_name)) END) AS u
  FROM s)
SELECT CAST(n AS BIGINT) AS total_transactions,
       CAST(cur AS DECIMAL(20,2)) AS total_revenue,
       CAST(CASE WHEN n = 0 THEN 0 ELSE round(cur / n, 2) END AS DECIMAL(20,2)) AS average_transaction,
       CAST(u AS BIGINT) AS unique_customers,
       CAST(CASE WHEN prev = 0 THEN 0 ELSE round(100 * (cur - prev) / prev, 2) END AS DECIMAL(20,2)) AS revenue_change
FROM a
