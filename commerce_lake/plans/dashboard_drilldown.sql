located_things AS (
  SELECT 'category' AS topic, l.region, l.state, l.city, p.product_category_name AS item
  FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
  JOIN located_periods l ON i.order_id = l.order_id
  UNION ALL
  SELECT 'payment_method', l.region, l.state, l.city, p.payment_method
  FROM clean_payments p JOIN located_periods l ON p.order_id = l.order_id
),
levels AS (
  SELECT topic, 'region' AS level, region, NULL AS state, NULL AS city, item FROM located_things
  UNION ALL SELECT topic, 'state', region, state, NULL, item FROM located_things
  UNION ALL SELECT topic, 'city', region, state, city, item FROM located_things
),
amounts AS (
  SELECT topic, level, region, state, city, item, count(*) AS amount FROM levels GROUP BY ALL
),
shares AS (
  SELECT *, CAST(sum(amount) OVER (PARTITION BY topic, level, region, state, city) AS BIGINT) AS t FROM amounts
)
SELECT topic, level, region, state, city,
       CAST(row_number() OVER (PARTITION BY topic, level, region, state, city
                               ORDER BY amount DESC, item ASC NULLS LAST) AS INTEGER) AS rank,
       item, amount, ((2 * amount * 10000 + t) // (2 * t)) / 100.0 AS share_pct
FROM shares
