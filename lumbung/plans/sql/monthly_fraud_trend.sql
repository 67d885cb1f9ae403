WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS orders,
           COUNT(*) FILTER (WHERE is_flagged) AS flagged_orders,
           CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
    FROM shop_orders GROUP BY 1
)
SELECT month, orders, flagged_orders, fraud_rate,
       CAST(fraud_rate - lag(fraud_rate) OVER (ORDER BY month) AS DECIMAL(6,4)) AS rate_change,
       orders - lag(orders) OVER (ORDER BY month) AS orders_change
FROM m
