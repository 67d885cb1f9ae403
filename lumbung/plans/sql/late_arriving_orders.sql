SELECT order_id, order_date, created_at,
       (epoch_us(created_at) - epoch_us(order_date)) // 1000000 AS lag_seconds, is_flagged
FROM shop_orders WHERE created_at > order_date + INTERVAL 24 HOUR
