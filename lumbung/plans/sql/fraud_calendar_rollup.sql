SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(quarter(o.order_date) AS INTEGER) AS quarter,
       CAST(month(o.order_date) AS INTEGER) AS month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE o.is_flagged) AS flagged_orders, CAST(COALESCE(SUM(o.net_amount), 0) AS DECIMAL(25,2)) AS net_amount, CAST(COALESCE(SUM(o.net_amount) FILTER (WHERE o.is_flagged), 0) AS DECIMAL(25,2)) AS flagged_net_amount, CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE o.is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM shop_orders o
GROUP BY ROLLUP (year(o.order_date), quarter(o.order_date), month(o.order_date))
