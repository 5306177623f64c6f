banded AS (
  SELECT p.product_category_name,
         CASE WHEN i.price >= 500 THEN '500+' WHEN i.price >= 200 THEN '200-500' WHEN i.price >= 100 THEN '100-200'
              WHEN i.price >= 50 THEN '50-100' ELSE '0-50' END AS price_band
  FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
),
counts AS (
  SELECT product_category_name, price_band, count(*) AS items,
         CAST(sum(count(*)) OVER (PARTITION BY product_category_name) AS BIGINT) AS t
  FROM banded GROUP BY product_category_name, price_band
)
SELECT product_category_name, price_band, items, ((2 * items * 10000 + t) // (2 * t)) / 100.0 AS share_pct
FROM counts
