first_ts AS (SELECT order_id, min(order_purchase_timestamp) AS ts FROM clean_orders GROUP BY order_id),
monthly AS (
  SELECT CAST(year(f.ts) AS INTEGER) AS year, CAST(month(f.ts) AS INTEGER) AS month,
         sum(CAST(i.price AS DECIMAL(38,6))) AS r
  FROM clean_order_items i JOIN first_ts f ON i.order_id = f.order_id
  GROUP BY ALL
),
paired AS (
  SELECT m.year, m.month, m.r, p.r AS pr
  FROM monthly m LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
)
SELECT year, month, CAST(round(r, 2) AS DOUBLE) AS revenue, CAST(round(pr, 2) AS DOUBLE) AS prev_revenue,
       CASE WHEN pr IS NULL OR pr = 0 THEN NULL
            ELSE sign(r - pr) * sign(pr) * ((2 * abs(CAST((r - pr) * 1000000 AS HUGEINT)) * 10000 + abs(CAST(pr * 1000000 AS HUGEINT)))
                  // (2 * abs(CAST(pr * 1000000 AS HUGEINT)))) / 100.0 END AS growth_pct
FROM paired
