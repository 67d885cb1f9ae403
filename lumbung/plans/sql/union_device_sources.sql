SELECT device_fingerprint, device_type, os, browser, ip_address, is_flagged, 'registry' AS source,
       device_id AS source_id
FROM customer_devices
UNION ALL
SELECT device_fingerprint, NULL, NULL, NULL, ip_address, FALSE, 'order', order_id
FROM shop_orders WHERE device_fingerprint IS NOT NULL
UNION ALL
SELECT device_fingerprint, NULL, NULL, NULL, NULL, FALSE, 'review', review_id
FROM product_reviews WHERE device_fingerprint IS NOT NULL
