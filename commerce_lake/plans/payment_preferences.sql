totals AS (
  SELECT l.region, p.payment_method, count(*) AS payment_count
  FROM clean_payments p JOIN located_periods l ON p.order_id = l.order_id
  GROUP BY ALL
),
shares AS (
  SELECT *, sum(payment_count) OVER (PARTITION BY region) AS t FROM totals
)
SELECT region, payment_method, payment_count,
       ((2 * payment_count * 10000 + t) // (2 * t)) / 100.0 AS share_pct,
       CAST(row_number() OVER (PARTITION BY region ORDER BY payment_count DESC, payment_method ASC) AS INTEGER) AS rank
FROM shares
