handoffs AS (
  SELECT DISTINCT order_id, order_purchase_timestamp, order_delivered_carrier_date FROM clean_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
),
pairs AS (
  SELECT s.seller_id, (epoch(h.order_delivered_carrier_date) - epoch(h.order_purchase_timestamp)) / 3600.0 AS hours
  FROM (SELECT DISTINCT order_id, seller_id FROM clean_order_items) s JOIN handoffs h ON s.order_id = h.order_id
)
SELECT seller_id, count(*) AS orders, avg(hours) AS avg_hours, CAST(median(hours) AS DOUBLE) AS median_hours
FROM pairs GROUP BY seller_id
