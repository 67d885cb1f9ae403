SELECT o.order_id, o.customer_id, c.registered_at, o.order_date,
       (epoch_us(o.order_date) - epoch_us(c.registered_at)) // 1000000 AS seconds_since_registration,
       o.net_amount, o.is_flagged
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE c.registered_at IS NOT NULL AND o.order_date >= c.registered_at
  AND o.order_date < c.registered_at + INTERVAL 7 DAY
