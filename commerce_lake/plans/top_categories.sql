totals AS (
  SELECT l.region, p.product_category_name, count(*) AS units_sold
  FROM clean_order_items i
  JOIN clean_products p ON i.product_id = p.product_id
  JOIN located_periods l ON i.order_id = l.order_id
  GROUP BY ALL
),
ranked AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY units_sold DESC, product_category_name ASC NULLS LAST) AS INTEGER) AS rank,
         product_category_name, units_sold
  FROM totals
)
SELECT region, rank, product_category_name, units_sold FROM ranked WHERE rank <= 3
