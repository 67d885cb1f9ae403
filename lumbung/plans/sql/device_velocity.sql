SELECT device_fingerprint, CAST(order_date AS DATE) AS order_day, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) AS orders, COUNT(*) FILTER (WHERE is_flagged) AS flagged_orders,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order
FROM shop_orders WHERE device_fingerprint IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT customer_id) >= 2
