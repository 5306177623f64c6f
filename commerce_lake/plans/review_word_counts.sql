texts AS (
  SELECT review_score, regexp_extract_all(lower(review_comment_message), '\p{L}+') AS words
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_comment_message IS NOT NULL
),
occ AS (
  SELECT review_score, unnest(words) AS word FROM texts
),
rev AS (
  SELECT review_score, unnest(list_distinct(words)) AS word FROM texts
),
o AS (SELECT review_score, word, count(*) AS occurrences FROM occ GROUP BY ALL),
r AS (SELECT review_score, word, count(*) AS reviews FROM rev GROUP BY ALL)
SELECT o.review_score, o.word, o.occurrences, r.reviews
FROM o JOIN r ON o.review_score IS NOT DISTINCT FROM r.review_score AND o.word = r.word
