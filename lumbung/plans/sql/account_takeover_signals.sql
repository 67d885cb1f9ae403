WITH changed AS (
  SELECT o.order_id, MIN(p.changed_at) AS first_change_at, COUNT(*) AS changes
  FROM shop_orders o JOIN profile_changes p
    ON p.customer_id = o.customer_id AND p.changed_at BETWEEN o.order_date - INTERVAL 72 HOURS AND o.order_date
  WHERE o.device_fingerprint IS NOT NULL AND o.shipping_city IS NOT NULL
  GROUP BY o.order_id
)
SELECT o.order_id, o.customer_id, c.first_change_at, c.changes, o.order_date, o.device_fingerprint, o.shipping_city, o.net_amount, o.is_flagged
FROM shop_orders o JOIN changed c USING (order_id)
WHERE EXISTS (SELECT 1 FROM shop_orders p WHERE p.customer_id = o.customer_id AND p.order_date < c.first_change_at)
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.customer_id = o.customer_id AND p.order_date < c.first_change_at
                  AND p.device_fingerprint = o.device_fingerprint)
  AND NOT EXISTS (SELECT 1 FROM customer_devices d WHERE d.customer_id = o.customer_id AND d.device_fingerprint = o.device_fingerprint
                  AND (d.first_seen IS NULL OR d.first_seen < c.first_change_at))
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.customer_id = o.customer_id AND p.order_date < c.first_change_at
                  AND lower(regexp_replace(p.shipping_city, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(o.shipping_city, '^\s+|\s+$', '', 'g')))
