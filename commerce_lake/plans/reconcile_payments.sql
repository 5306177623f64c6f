billed AS (SELECT order_id, sum(CAST(total_value AS DECIMAL(38,6))) AS it FROM clean_order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(CAST(payment_amount AS DECIMAL(38,6))) AS pt FROM clean_payments GROUP BY order_id),
both_sides AS (
  SELECT coalesce(b.order_id, p.order_id) AS order_id,
         coalesce(b.it, CAST(0 AS DECIMAL(38,6))) AS it, coalesce(p.pt, CAST(0 AS DECIMAL(38,6))) AS pt
  FROM billed b FULL OUTER JOIN paid p ON b.order_id = p.order_id
)
SELECT order_id, CAST(round(it, 2) AS DOUBLE) AS items_total, CAST(round(pt, 2) AS DOUBLE) AS paid_total,
       CAST(round(pt - it, 2) AS DOUBLE) AS difference
FROM both_sides WHERE abs(pt - it) > 0.01
