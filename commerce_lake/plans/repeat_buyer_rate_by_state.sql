per_person AS (
  SELECT p.state, p.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
  GROUP BY ALL
),
counts AS (
  SELECT state, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers FROM per_person GROUP BY state
)
SELECT state, buyers, repeat_buyers, ((2 * repeat_buyers * 10000 + buyers) // (2 * buyers)) / 100.0 AS repeat_pct
FROM counts
