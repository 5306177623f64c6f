counts AS (
  SELECT review_id, count(DISTINCT order_id) AS order_count, count(DISTINCT review_score) AS score_count
  FROM clean_reviews WHERE review_id IS NOT NULL GROUP BY review_id
)
SELECT * FROM counts WHERE order_count >= 2
