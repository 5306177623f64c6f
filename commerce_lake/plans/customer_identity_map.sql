records AS (
  SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids, count(DISTINCT state) AS states
  FROM customer_profile GROUP BY customer_unique_id
),
bought AS (
  SELECT p.customer_unique_id, count(DISTINCT o.order_id) AS orders,
         min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
  FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
  GROUP BY p.customer_unique_id
)
SELECT r.customer_unique_id, r.customer_ids, r.states, coalesce(b.orders, 0) AS orders, b.first_purchase, b.last_purchase
FROM records r LEFT JOIN bought b ON r.customer_unique_id = b.customer_unique_id
