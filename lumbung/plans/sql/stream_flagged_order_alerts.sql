SELECT order_id, customer_id, order_date, net_amount, device_fingerprint, ip_address, shipping_city
FROM shop_orders WHERE is_flagged
