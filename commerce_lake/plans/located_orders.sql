SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, p.region, p.state, p.city, o.year, o.month
FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
