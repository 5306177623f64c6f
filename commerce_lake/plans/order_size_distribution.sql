per_order AS (
  SELECT order_id, count(*) AS items, count(DISTINCT product_id) AS products FROM clean_order_items GROUP BY order_id
)
SELECT items, products, count(*) AS orders FROM per_order GROUP BY ALL
