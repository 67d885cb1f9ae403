SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key, shipping_city AS city, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged_orders, CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(25,2)) AS net_amount,
       CAST(COALESCE(SUM(net_amount) FILTER (WHERE is_flagged), 0) AS DECIMAL(25,2)) AS flagged_net_amount,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM shop_orders WHERE shipping_city IS NOT NULL GROUP BY 1, 2
