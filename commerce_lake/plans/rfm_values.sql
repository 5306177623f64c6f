ref AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) + 1 AS d FROM clean_orders),
rows_ AS (
  SELECT p.customer_unique_id, o.order_id, o.order_purchase_timestamp
  FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
),
rec AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(DISTINCT order_id) AS frequency
  FROM rows_ GROUP BY customer_unique_id
),
paid AS (SELECT order_id, sum(CAST(payment_amount AS DECIMAL(38,6))) AS v FROM clean_payments GROUP BY order_id),
money AS (
  SELECT po.customer_unique_id, sum(paid.v) AS m
  FROM (SELECT DISTINCT customer_unique_id, order_id FROM rows_) po JOIN paid ON po.order_id = paid.order_id
  GROUP BY po.customer_unique_id
)
SELECT r.customer_unique_id, r.last_purchase,
       CAST(date_diff('day', CAST(r.last_purchase AS DATE), (SELECT d FROM ref)) AS INTEGER) AS recency_days,
       r.frequency, coalesce(CAST(round(m.m, 2) AS DOUBLE), 0.0) AS monetary
FROM rec r LEFT JOIN money m ON r.customer_unique_id = m.customer_unique_id
