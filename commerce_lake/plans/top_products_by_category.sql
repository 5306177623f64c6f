units AS (
  SELECT p.product_category_name, i.product_id, count(*) AS units
  FROM clean_order_items i JOIN clean_products p ON i.product_id = p.product_id
  GROUP BY ALL
),
ranked AS (
  SELECT product_category_name,
         CAST(row_number() OVER (PARTITION BY product_category_name ORDER BY units DESC, product_id ASC) AS INTEGER) AS rank,
         product_id, units
  FROM units
)
SELECT * FROM ranked WHERE rank <= 10
