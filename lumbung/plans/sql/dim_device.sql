WITH cands AS (
    SELECT device_fingerprint, device_type, os, browser, ip_address, is_flagged,
           0 AS src, CAST(NULL AS TIMESTAMP) AS t, device_id AS id
    FROM customer_devices
    UNION ALL
    SELECT device_fingerprint, NULL, NULL, NULL, ip_address, FALSE, 1, order_date, order_id
    FROM shop_orders WHERE device_fingerprint IS NOT NULL
    UNION ALL
    SELECT device_fingerprint, NULL, NULL, NULL, NULL, FALSE, 2, NULL, 0
    FROM product_reviews WHERE device_fingerprint IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_fingerprint
        ORDER BY CASE WHEN device_type IS NOT NULL THEN 0 ELSE 1 END, src, t NULLS FIRST, id NULLS FIRST,
                 device_type NULLS FIRST, os NULLS FIRST, browser NULLS FIRST, ip_address NULLS FIRST,
                 is_flagged NULLS FIRST) AS rn
    FROM cands
)
SELECT CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(COALESCE(CAST(device_fingerprint AS VARCHAR), chr(0))), 1, 8))::BIGINT % 65536), device_fingerprint) AS BIGINT) AS device_id,
       device_fingerprint, device_type, os, browser, ip_address,
       CASE WHEN ip_address IS NULL THEN NULL WHEN length(ip_address) - length(replace(ip_address, '.', '')) >= 3 THEN array_to_string(string_split(ip_address, '.')[1:3], '.') ELSE ip_address END AS ip_prefix,
       is_flagged
FROM ranked WHERE rn = 1
