first_ts AS (SELECT order_id, min(order_purchase_timestamp) AS ts FROM clean_orders GROUP BY order_id)
SELECT i.seller_id, CAST(year(f.ts) AS INTEGER) AS year, CAST(month(f.ts) AS INTEGER) AS month,
       count(*) AS items, count(DISTINCT i.order_id) AS orders,
       CAST(round(sum(CAST(i.price AS DECIMAL(38,6))), 2) AS DOUBLE) AS revenue
FROM clean_order_items i JOIN first_ts f ON i.order_id = f.order_id
GROUP BY ALL
