WITH u AS (SELECT DISTINCT ON (usage_id) * FROM promo_usage ORDER BY usage_id)
SELECT promo_id, device_fingerprint, COUNT(*) AS usages, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged_usages
FROM u WHERE device_fingerprint IS NOT NULL
GROUP BY promo_id, device_fingerprint HAVING COUNT(*) >= 2
