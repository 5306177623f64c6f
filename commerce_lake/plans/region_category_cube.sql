units AS (
  SELECT l.region, p.product_category_name, l.year
  FROM clean_order_items i
  JOIN clean_products p ON i.product_id = p.product_id
  JOIN located_periods l ON i.order_id = l.order_id
)
SELECT CAST(grouping(region, product_category_name, year) AS INTEGER) AS grouping_id,
       region, product_category_name, year, count(*) AS units_sold
FROM units
GROUP BY CUBE (region, product_category_name, year)
