SELECT o.order_id, o.customer_id,
       (SELECT COUNT(*) FROM shop_orders p WHERE p.customer_id = o.customer_id AND p.order_date < o.order_date) AS past_orders,
       COALESCE((SELECT SUM(p.net_amount) FROM shop_orders p WHERE p.customer_id = o.customer_id AND p.order_date < o.order_date), 0)
         AS past_spent,
       (SELECT MAX(p.order_date) FROM shop_orders p WHERE p.customer_id = o.customer_id AND p.order_date < o.order_date) AS last_order_at,
       (SELECT COUNT(*) FROM refund_records r WHERE r.customer_id = o.customer_id AND r.created_at < o.order_date) AS past_refunds,
       (SELECT MAX(c.changed_at) FROM profile_changes c WHERE c.customer_id = o.customer_id AND c.changed_at < o.order_date) AS last_change_at,
       EXISTS (SELECT 1 FROM shop_orders p WHERE p.customer_id = o.customer_id AND p.device_fingerprint = o.device_fingerprint
               AND p.order_date < o.order_date) AS known_device,
       (SELECT COUNT(DISTINCT p.customer_id) FROM shop_orders p WHERE p.device_fingerprint = o.device_fingerprint
               AND p.order_date < o.order_date AND p.customer_id IS DISTINCT FROM o.customer_id) AS device_customers,
       o.is_flagged
FROM shop_orders o
