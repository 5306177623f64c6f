first_month AS (
  SELECT order_id, min(year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1) AS m
  FROM clean_orders GROUP BY order_id
),
person_months AS (
  SELECT DISTINCT po.customer_unique_id, fm.m
  FROM (SELECT DISTINCT p.customer_unique_id, o.order_id
        FROM clean_orders o JOIN customer_profile p ON o.customer_id = p.customer_id) po
  JOIN first_month fm ON po.order_id = fm.order_id
),
cohorts AS (SELECT customer_unique_id, min(m) AS c FROM person_months GROUP BY customer_unique_id),
sizes AS (SELECT c, count(*) AS cohort_size FROM cohorts GROUP BY c),
active AS (
  SELECT co.c, pm.m - co.c AS k, count(*) AS active
  FROM person_months pm JOIN cohorts co ON pm.customer_unique_id = co.customer_unique_id
  GROUP BY ALL
)
SELECT CAST(a.c // 12 AS INTEGER) AS cohort_year, CAST(a.c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.k AS INTEGER) AS month_offset, s.cohort_size, a.active,
       ((2 * a.active * 10000 + s.cohort_size) // (2 * s.cohort_size)) / 100.0 AS retention_pct
FROM active a JOIN sizes s ON a.c = s.c
