combos AS (
  SELECT DISTINCT order_id, order_delivered_customer_date, order_estimated_delivery_date FROM clean_orders
  WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS order_count
FROM combos GROUP BY ALL
