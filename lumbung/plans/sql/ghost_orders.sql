SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.net_amount, o.is_flagged
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
