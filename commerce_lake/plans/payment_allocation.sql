paid AS (
  SELECT order_id, payment_method, CAST(sum(CAST(payment_amount AS DECIMAL(38,2))) * 100 AS HUGEINT) AS paid
  FROM clean_payments GROUP BY ALL
),
valued AS (
  SELECT *, greatest(CAST(CAST(total_value AS DECIMAL(38,2)) * 100 AS HUGEINT), 0) AS value FROM clean_order_items
),
weighted AS (
  SELECT v.order_id, item_id, product_id, seller_id, CASE WHEN total > 0 THEN value ELSE 1 END AS weight,
         CASE WHEN total > 0 THEN total ELSE n END AS weights
  FROM valued v JOIN (SELECT order_id, CAST(sum(value) AS HUGEINT) AS total, count(*) AS n FROM valued GROUP BY order_id) o
    ON v.order_id = o.order_id
),
cut AS (
  SELECT p.order_id, payment_method, item_id, product_id, seller_id, paid, weights, paid * weight AS exact_share,
         ((paid * weight) % weights + weights) % weights AS fraction
  FROM paid p LEFT JOIN weighted w ON p.order_id = w.order_id
),
ranked AS (
  SELECT *, (exact_share - fraction) // weights AS share,
         row_number() OVER (PARTITION BY order_id, payment_method ORDER BY fraction DESC, item_id) AS turn,
         sum(fraction) OVER (PARTITION BY order_id, payment_method) // weights AS left_over
  FROM cut
)
SELECT order_id, payment_method, item_id, product_id, seller_id,
       CAST(coalesce(share + CASE WHEN turn <= left_over THEN 1 ELSE 0 END, paid) AS DOUBLE) / 100 AS amount
FROM ranked
