counts AS (
  SELECT year, month, count(*) AS orders,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled,
         count(*) FILTER (WHERE order_status = 'unavailable') AS unavailable
  FROM clean_orders GROUP BY ALL
)
SELECT year, month, orders, canceled, unavailable,
       ((2 * (canceled + unavailable) * 10000 + orders) // (2 * orders)) / 100.0 AS lost_pct
FROM counts
