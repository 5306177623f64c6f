units AS (
  SELECT l.region, l.state
  FROM clean_order_items i
  JOIN clean_products p ON i.product_id = p.product_id
  JOIN located_periods l ON i.order_id = l.order_id
)
SELECT 'state' AS level, region, state, count(*) AS units_sold FROM units GROUP BY region, state
UNION ALL
SELECT 'region', region, NULL, count(*) FROM units GROUP BY region
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM units HAVING count(*) > 0
