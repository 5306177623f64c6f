sums AS (
  SELECT product_category_name, count(*) AS products, sum(CAST(product_weight_g AS DECIMAL(38,6))) AS s,
         count(*) FILTER (WHERE product_size_category = 'Small') AS small,
         count(*) FILTER (WHERE product_size_category = 'Medium') AS medium,
         count(*) FILTER (WHERE product_size_category = 'Large') AS large
  FROM clean_products GROUP BY ALL
)
SELECT product_category_name, products,
       sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + products * 10000) // (2 * products * 10000)) / 100.0 AS avg_weight_g,
       small, medium, large
FROM sums
