kept AS (
  SELECT DISTINCT * FROM geolocation
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS n_points,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM kept
WHERE geolocation_lat BETWEEN -34 AND 5.5 AND geolocation_lng BETWEEN -74 AND -34
GROUP BY ALL
