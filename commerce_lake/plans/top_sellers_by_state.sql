revenue AS (
  SELECT l.state, i.seller_id, sum(CAST(i.price AS DECIMAL(38,6))) AS r
  FROM clean_order_items i JOIN located_periods l ON i.order_id = l.order_id
  GROUP BY ALL
),
ranked AS (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY r DESC, seller_id ASC) AS INTEGER) AS rank, seller_id, r
  FROM revenue
)
SELECT state, rank, seller_id, CAST(round(r, 2) AS DOUBLE) AS revenue FROM ranked WHERE rank <= 5
