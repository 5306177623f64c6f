sums AS (
  SELECT l.region, l.year, l.month, count(*) AS reviews,
         sum(CAST(r.review_score AS DECIMAL(38,6))) AS s,
         count(*) FILTER (WHERE r.review_score = 5) AS five
  FROM clean_reviews r JOIN located_periods l ON r.order_id = l.order_id
  WHERE r.review_score IS NOT NULL
  GROUP BY ALL
)
SELECT region, year, month, reviews,
       sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + reviews * 10000) // (2 * reviews * 10000)) / 100.0 AS avg_score,
       ((2 * five * 10000 + reviews) // (2 * reviews)) / 100.0 AS five_star_pct
FROM sums
