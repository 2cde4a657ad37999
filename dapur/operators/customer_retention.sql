-- Customers of each first month who came back in each month since, and what they spent.
WITH o AS (
  SELECT lower(trim(customer_name)) AS customer, CAST(date_trunc('month', created_at) AS DATE) AS month, total FROM pos_orders
  WHERE lower(trim(status)) <> 'cancelled' AND trim(customer_name) <> ''),
f AS (SELECT customer, min(month) AS first_month FROM o GROUP BY 1),
n AS (SELECT first_month, count(*) AS customers FROM f GROUP BY 1),
r AS (SELECT first_month, month, count(DISTINCT customer) AS returned, sum(total) AS revenue FROM o JOIN f USING (customer) GROUP BY 1, 2),
m AS (SELECT first_month, customers, CAST(unnest(generate_series(first_month, (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM n)
SELECT first_month, month, customers, coalesce(returned, 0) AS returned,
       CAST(floor(coalesce(returned, 0) * 10000 / customers + 0.5) / 100 AS DECIMAL(5,2)) AS share,
       CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM m LEFT JOIN r USING (first_month, month)
