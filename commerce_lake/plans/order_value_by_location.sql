vals AS (
  SELECT order_id, sum(CAST(total_value AS DECIMAL(38,6))) AS v FROM clean_order_items GROUP BY order_id
),
placed AS (
  SELECT DISTINCT o.order_id, p.region, p.state, p.city, o.year, o.month
  FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
),
sums AS (
  SELECT region, state, city, year, month, count(*) AS n, sum(v) AS s
  FROM placed JOIN vals USING (order_id) GROUP BY ALL
)
SELECT region, state, city, year, month, n AS order_count,
       sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + n * 10000) // (2 * n * 10000)) / 100.0 AS avg_order_value
FROM sums
