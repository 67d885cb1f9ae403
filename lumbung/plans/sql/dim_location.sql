WITH ranked AS (
    SELECT shipping_city, shipping_province, shipping_lat, shipping_lng,
           row_number() OVER (PARTITION BY shipping_city, shipping_province
                              ORDER BY order_date, order_id, shipping_lat NULLS FIRST,
                                       shipping_lng NULLS FIRST) AS rn
    FROM shop_orders WHERE shipping_city IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(chr(31), COALESCE(CAST(shipping_city AS VARCHAR), chr(0)), COALESCE(CAST(shipping_province AS VARCHAR), chr(0)))), 1, 8))::BIGINT % 65536),
                                        shipping_city, shipping_province NULLS LAST) AS BIGINT) AS location_id,
       shipping_city AS city, shipping_province AS province, CAST(NULL AS VARCHAR) AS postal_code,
       CAST(ROUND(shipping_lat, 6) AS DECIMAL(9,6)) AS latitude,
       CAST(ROUND(shipping_lng, 6) AS DECIMAL(9,6)) AS longitude,
       (shipping_lat IS NOT NULL AND shipping_lng IS NOT NULL AND abs(shipping_lat) > 0.1) AS is_valid_coordinates
FROM ranked WHERE rn = 1
