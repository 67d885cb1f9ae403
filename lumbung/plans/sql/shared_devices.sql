WITH links AS (
    SELECT device_fingerprint, customer_id FROM shop_orders
    WHERE device_fingerprint IS NOT NULL AND customer_id IS NOT NULL
    UNION
    SELECT device_fingerprint, customer_id FROM customer_devices
    WHERE device_fingerprint IS NOT NULL AND customer_id IS NOT NULL
), shared AS (
    SELECT device_fingerprint, COUNT(*) AS customers FROM links GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT s.device_fingerprint, s.customers,
       (SELECT COUNT(*) FROM shop_orders o WHERE o.device_fingerprint = s.device_fingerprint) AS orders,
       (SELECT COUNT(*) FILTER (WHERE o.is_flagged) FROM shop_orders o
        WHERE o.device_fingerprint = s.device_fingerprint) AS flagged_orders,
       (SELECT COUNT(*) FROM customer_devices d WHERE d.device_fingerprint = s.device_fingerprint) AS registry_rows
FROM shared s
