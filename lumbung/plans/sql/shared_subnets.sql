WITH o AS (
    SELECT CASE WHEN ip_address IS NULL THEN NULL WHEN length(ip_address) - length(replace(ip_address, '.', '')) >= 3 THEN array_to_string(string_split(ip_address, '.')[1:3], '.') ELSE ip_address END AS ip_prefix, customer_id, is_flagged
    FROM shop_orders WHERE ip_address IS NOT NULL
)
SELECT ip_prefix, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged_orders,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM o GROUP BY ip_prefix HAVING COUNT(DISTINCT customer_id) >= 2
