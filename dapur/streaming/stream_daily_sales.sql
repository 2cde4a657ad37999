-- Per creation day, orders whose latest version is not cancelled and their latest totals.
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT order_id, version, status, total, created_at FROM order_changes)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(total) AS DECIMAL(20,2)) AS revenue
FROM latest WHERE lower(trim(status)) <> 'cancelled'
GROUP BY 1
