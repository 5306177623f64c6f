ids AS (SELECT DISTINCT customer_id FROM customers)
SELECT ids.customer_id, coalesce(s.total_orders, 0) AS total_orders, coalesce(s.delivered_orders, 0) AS delivered_orders
FROM ids LEFT JOIN raw_order_stats s ON ids.customer_id = s.customer_id
