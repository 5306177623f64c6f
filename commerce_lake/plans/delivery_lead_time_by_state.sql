delivered AS (
  SELECT DISTINCT p.state, o.order_id, o.order_purchase_timestamp, o.order_delivered_customer_date
  FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL
),
days AS (
  SELECT state, (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 3600.0 / 24 AS d
  FROM delivered
)
SELECT state, count(*) AS delivered, avg(d) AS avg_days, CAST(median(d) AS DOUBLE) AS median_days
FROM days GROUP BY state
