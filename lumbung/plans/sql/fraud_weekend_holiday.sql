WITH d AS (
    SELECT CAST(order_date AS DATE) AS d, is_flagged, net_amount FROM shop_orders
)
SELECT isodow(d) >= 6 AS is_weekend,
       (year(d) * 10000 + month(d) * 100 + day(d)) IN
           (20250101, 20250129, 20250331, 20250401, 20250501, 20250529, 20250601) AS is_holiday,
       COUNT(DISTINCT d) AS days, COUNT(*) AS orders, COUNT(*) FILTER (WHERE is_flagged) AS flagged_orders, CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(25,2)) AS net_amount, CAST(COALESCE(SUM(net_amount) FILTER (WHERE is_flagged), 0) AS DECIMAL(25,2)) AS flagged_net_amount, CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM d GROUP BY 1, 2
