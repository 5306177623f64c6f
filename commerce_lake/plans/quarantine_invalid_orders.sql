known AS (SELECT DISTINCT customer_id FROM customers),
checked AS (
  SELECT o.*,
         list_filter([CASE WHEN o.order_id IS NULL THEN 'null_order_id' END,
                      CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' END,
                      CASE WHEN o.order_purchase_timestamp IS NULL THEN 'null_purchase_time' END,
                      CASE WHEN o.customer_id IS NOT NULL AND k.customer_id IS NULL THEN 'unknown_customer' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM order_headers o LEFT JOIN known k ON o.customer_id = k.customer_id
)
SELECT * FROM checked WHERE len(reasons) > 0
