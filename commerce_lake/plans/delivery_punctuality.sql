dated AS (
  SELECT p.region, p.state, p.city, o.year, o.month,
         date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS d
  FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
),
counts AS (
  SELECT region, state, city, year, month,
         count(*) FILTER (WHERE d = 0) AS on_time_count,
         count(*) FILTER (WHERE d > 0) AS late_count,
         count(*) FILTER (WHERE d < 0) AS early_count,
         count(*) AS total_count
  FROM dated GROUP BY ALL
)
SELECT region, state, city, year, month, on_time_count, late_count, early_count, total_count,
       ((2 * on_time_count * 10000 + total_count) // (2 * total_count)) / 100.0 AS on_time_pct,
       ((2 * late_count * 10000 + total_count) // (2 * total_count)) / 100.0 AS late_pct,
       ((2 * early_count * 10000 + total_count) // (2 * total_count)) / 100.0 AS early_pct
FROM counts
