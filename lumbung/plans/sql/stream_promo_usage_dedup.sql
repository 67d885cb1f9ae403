SELECT DISTINCT ON (usage_id) usage_id, promo_id, order_id, customer_id, device_fingerprint, ip_address,
       used_at, is_flagged
FROM promo_usage ORDER BY usage_id
