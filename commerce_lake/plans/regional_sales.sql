sums AS (
  SELECT l.region, l.year, l.month, count(DISTINCT i.order_id) AS order_count, count(*) AS units,
         sum(CAST(i.price AS DECIMAL(38,6))) AS sp, count(i.price) AS np,
         sum(CAST(i.freight_cost AS DECIMAL(38,6))) AS sf, count(i.freight_cost) AS nf
  FROM clean_order_items i JOIN located_periods l ON i.order_id = l.order_id
  GROUP BY ALL
)
SELECT region, year, month, order_count, units, CAST(round(sp, 2) AS DOUBLE) AS revenue,
       sign(sp) * ((2 * abs(CAST(sp * 1000000 AS HUGEINT)) + np * 10000) // (2 * np * 10000)) / 100.0 AS avg_price,
       sign(sf) * ((2 * abs(CAST(sf * 1000000 AS HUGEINT)) + nf * 10000) // (2 * nf * 10000)) / 100.0 AS avg_freight
FROM sums
