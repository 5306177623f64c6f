sums AS (
  SELECT s.state AS seller_state, l.state AS customer_state, count(*) AS items,
         sum(CAST(i.freight_cost AS DECIMAL(38,6))) AS f, count(i.freight_cost) AS n
  FROM clean_order_items i
  JOIN clean_sellers s ON i.seller_id = s.seller_id
  JOIN located_periods l ON i.order_id = l.order_id
  GROUP BY ALL
)
SELECT seller_state, customer_state, items,
       sign(f) * ((2 * abs(CAST(f * 1000000 AS HUGEINT)) + n * 10000) // (2 * n * 10000)) / 100.0 AS avg_freight,
       seller_state = customer_state AS same_state
FROM sums
