sums AS (
  SELECT year, month, count(*) AS approved, sum(CAST(approval_time_minutes AS DECIMAL(38,6))) AS s,
         CAST(median(approval_time_minutes) AS DOUBLE) AS median_minutes,
         count(*) FILTER (WHERE approval_time_minutes < 0) AS negative_count
  FROM clean_orders WHERE approval_time_minutes IS NOT NULL GROUP BY ALL
)
SELECT year, month, approved,
       sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + approved * 10000) // (2 * approved * 10000)) / 100.0 AS avg_minutes,
       median_minutes, negative_count
FROM sums
