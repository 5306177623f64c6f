combos AS (
  SELECT DISTINCT order_id, order_delivered_customer_date, order_estimated_delivery_date FROM clean_orders
),
pairs AS (
  SELECT r.review_score,
         date_diff('day', CAST(c.order_estimated_delivery_date AS DATE), CAST(c.order_delivered_customer_date AS DATE)) AS d
  FROM clean_reviews r JOIN combos c ON r.order_id = c.order_id
  WHERE r.review_score IS NOT NULL
),
sums AS (
  SELECT CASE WHEN d IS NULL THEN 'not_delivered' WHEN d < 0 THEN 'early' WHEN d = 0 THEN 'on_time'
              WHEN d <= 3 THEN 'late_1_3' WHEN d <= 7 THEN 'late_4_7' ELSE 'late_8_plus' END AS band,
         count(*) AS reviews, sum(CAST(review_score AS DECIMAL(38,6))) AS s,
         count(*) FILTER (WHERE review_score <= 2) AS low
  FROM pairs GROUP BY ALL
)
SELECT band, reviews,
       sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + reviews * 10000) // (2 * reviews * 10000)) / 100.0 AS avg_score,
       ((2 * low * 10000 + reviews) // (2 * reviews)) / 100.0 AS low_score_pct
FROM sums
