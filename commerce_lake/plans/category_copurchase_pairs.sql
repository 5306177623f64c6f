baskets AS (
  SELECT DISTINCT i.order_id, p.product_category_name AS category
  FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
  WHERE p.product_category_name IS NOT NULL
),
per_cat AS (SELECT category, count(*) AS n FROM baskets GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_both
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.category < b.category
  GROUP BY ALL
)
SELECT pairs.category_a, pairs.category_b, orders_both, ca.n AS orders_a, cb.n AS orders_b
FROM pairs JOIN per_cat ca ON pairs.category_a = ca.category JOIN per_cat cb ON pairs.category_b = cb.category
