WITH placed AS (
  SELECT *, lower(regexp_replace(shipping_city, '^\s+|\s+$', '', 'g')) AS city, lower(regexp_replace(shipping_province, '^\s+|\s+$', '', 'g')) AS province,
    radians(shipping_lat::DOUBLE) AS lat, radians(shipping_lng::DOUBLE) AS lng
  FROM shop_orders
  WHERE shipping_city IS NOT NULL AND shipping_lat BETWEEN -90 AND 90 AND shipping_lng BETWEEN -180 AND 180
), centred AS (
  SELECT *, MEDIAN(lat) OVER (PARTITION BY city, province) AS lat0, MEDIAN(lng) OVER (PARTITION BY city, province) AS lng0 FROM placed
), measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin((lat0 - lat) / 2), 2) + cos(lat) * cos(lat0) * pow(sin((lng0 - lng) / 2), 2)))) AS distance_km
  FROM centred
)
SELECT order_id, customer_id, shipping_city, shipping_province, distance_km, is_flagged FROM measured WHERE distance_km > 50
