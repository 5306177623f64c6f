rows_ AS (
  SELECT DISTINCT * FROM order_reviews
),
kept AS (
  SELECT CAST(year(review_creation_date) AS INTEGER) AS year, CAST(month(review_creation_date) AS INTEGER) AS month,
         (epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0 AS hours
  FROM rows_ WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
SELECT year, month, count(*) AS answered, avg(hours) AS avg_hours, CAST(median(hours) AS DOUBLE) AS median_hours
FROM kept GROUP BY ALL
