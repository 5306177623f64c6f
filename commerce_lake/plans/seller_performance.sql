sales AS (
  SELECT seller_id, count(*) AS items_sold, count(DISTINCT order_id) AS order_count,
         sum(CAST(price AS DECIMAL(38,6))) AS rev
  FROM clean_order_items GROUP BY seller_id
),
seller_orders AS (SELECT DISTINCT seller_id, order_id FROM clean_order_items),
scores AS (
  SELECT so.seller_id, sum(CAST(r.review_score AS DECIMAL(38,6))) AS s, count(*) AS n
  FROM seller_orders so JOIN clean_reviews r ON so.order_id = r.order_id
  WHERE r.review_score IS NOT NULL GROUP BY so.seller_id
),
late AS (
  SELECT order_id,
         bool_or(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) > 0) AS is_late
  FROM clean_orders
  WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  GROUP BY order_id
),
lateness AS (
  SELECT so.seller_id, count(*) AS n, count(*) FILTER (WHERE is_late) AS k
  FROM seller_orders so JOIN late ON so.order_id = late.order_id GROUP BY so.seller_id
)
SELECT s.seller_id, s.state, s.region,
       coalesce(sa.items_sold, 0) AS items_sold, coalesce(sa.order_count, 0) AS order_count,
       coalesce(CAST(round(sa.rev, 2) AS DOUBLE), 0.0) AS revenue,
       sign(sc.s) * ((2 * abs(CAST(sc.s * 1000000 AS HUGEINT)) + sc.n * 10000) // (2 * sc.n * 10000)) / 100.0 AS avg_review_score,
       ((2 * lt.k * 10000 + lt.n) // (2 * lt.n)) / 100.0 AS late_pct
FROM clean_sellers s
LEFT JOIN sales sa ON s.seller_id = sa.seller_id
LEFT JOIN scores sc ON s.seller_id = sc.seller_id
LEFT JOIN lateness lt ON s.seller_id = lt.seller_id
