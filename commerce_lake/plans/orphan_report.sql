r1 AS (
  SELECT 'order_headers.customer_id->customers.customer_id' AS relation, count(*) AS checked_rows,
         count(*) FILTER (WHERE c.customer_id IS NULL) AS orphan_rows,
         count(DISTINCT CASE WHEN c.customer_id IS NULL THEN l.customer_id END) AS orphan_values
  FROM order_headers l LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON l.customer_id = c.customer_id
  WHERE l.customer_id IS NOT NULL
),
r2 AS (
  SELECT 'order_items.order_id->order_headers.order_id', count(*), count(*) FILTER (WHERE c.order_id IS NULL),
         count(DISTINCT CASE WHEN c.order_id IS NULL THEN l.order_id END)
  FROM order_items l LEFT JOIN (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL) c ON l.order_id = c.order_id
  WHERE l.order_id IS NOT NULL
),
r3 AS (
  SELECT 'order_items.product_id->products.product_id', count(*), count(*) FILTER (WHERE c.product_id IS NULL),
         count(DISTINCT CASE WHEN c.product_id IS NULL THEN l.product_id END)
  FROM order_items l LEFT JOIN (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) c ON l.product_id = c.product_id
  WHERE l.product_id IS NOT NULL
),
r4 AS (
  SELECT 'order_items.seller_id->sellers.seller_id', count(*), count(*) FILTER (WHERE c.seller_id IS NULL),
         count(DISTINCT CASE WHEN c.seller_id IS NULL THEN l.seller_id END)
  FROM order_items l LEFT JOIN (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL) c ON l.seller_id = c.seller_id
  WHERE l.seller_id IS NOT NULL
),
r5 AS (
  SELECT 'order_payments.order_id->order_headers.order_id', count(*), count(*) FILTER (WHERE c.order_id IS NULL),
         count(DISTINCT CASE WHEN c.order_id IS NULL THEN l.order_id END)
  FROM order_payments l LEFT JOIN (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL) c ON l.order_id = c.order_id
  WHERE l.order_id IS NOT NULL
),
r6 AS (
  SELECT 'order_reviews.order_id->order_headers.order_id', count(*), count(*) FILTER (WHERE c.order_id IS NULL),
         count(DISTINCT CASE WHEN c.order_id IS NULL THEN l.order_id END)
  FROM order_reviews l LEFT JOIN (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL) c ON l.order_id = c.order_id
  WHERE l.order_id IS NOT NULL
)
SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3
UNION ALL SELECT * FROM r4 UNION ALL SELECT * FROM r5 UNION ALL SELECT * FROM r6
