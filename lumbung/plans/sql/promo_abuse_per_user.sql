WITH u AS (SELECT DISTINCT ON (usage_id) * FROM promo_usage ORDER BY usage_id)
SELECT u.promo_id, u.customer_id, p.promo_code, COUNT(*) AS usages,
       COUNT(DISTINCT u.order_id) AS distinct_orders, p.usage_limit_per_user,
       COUNT(*) - p.usage_limit_per_user AS excess, COUNT(*) FILTER (WHERE u.is_flagged) AS flagged_usages
FROM u JOIN promo_codes p ON p.promo_id = u.promo_id
WHERE u.customer_id IS NOT NULL AND p.usage_limit_per_user IS NOT NULL
GROUP BY u.promo_id, u.customer_id, p.promo_code, p.usage_limit_per_user
HAVING COUNT(*) > p.usage_limit_per_user
