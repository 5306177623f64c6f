centroids AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation)
  WHERE geolocation_lat BETWEEN -34 AND 5.5 AND geolocation_lng BETWEEN -74 AND -34
  GROUP BY ALL
),
cust AS (
  SELECT c.customer_id, p.state, z.lat AS clat, z.lng AS clng
  FROM unique_customers c JOIN centroids z ON c.customer_zip_code_prefix = z.zip
  JOIN customer_profile p ON c.customer_id = p.customer_id
),
sell AS (
  SELECT s.seller_id, z.lat AS slat, z.lng AS slng
  FROM unique_sellers s JOIN centroids z ON s.seller_zip_code_prefix = z.zip
),
pairs AS (
  SELECT cust.state, cust.clat, cust.clng, sell.slat, sell.slng
  FROM clean_order_items i
  JOIN sell ON i.seller_id = sell.seller_id
  JOIN (SELECT DISTINCT order_id, customer_id FROM clean_orders) o ON i.order_id = o.order_id
  JOIN cust ON o.customer_id = cust.customer_id
),
km AS (
  SELECT state,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(slat) - radians(clat)) / 2), 2)
           + cos(radians(clat)) * cos(radians(slat)) * pow(sin((radians(slng) - radians(clng)) / 2), 2)))) AS d
  FROM pairs
)
SELECT state, count(*) AS items, avg(d) AS avg_km, max(d) AS max_km FROM km GROUP BY state
