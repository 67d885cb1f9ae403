WITH cats AS (
    SELECT c.category_id, c.category_name, COALESCE(p.category_name, c.category_name) AS parent_category
    FROM categories c LEFT JOIN categories p ON c.parent_category_id = p.category_id
)
SELECT o.order_id, i.order_item_id, pay.payment_id, s.shipment_id, o.customer_id, o.order_date, o.status,
       o.total_amount, o.discount_amount, o.shipping_cost, o.net_amount, o.promo_id, o.shipping_city,
       o.shipping_province, o.shipping_lat, o.shipping_lng, o.shipping_method, o.device_fingerprint,
       o.ip_address AS order_ip, o.is_flagged, i.product_id, i.quantity, i.unit_price, i.subtotal,
       i.discount_per_item, c.full_name, c.city AS customer_city, c.province AS customer_province,
       c.account_type, c.registered_at, pr.product_name, pr.base_price, pr.cost_price,
       cats.category_name, cats.parent_category, pay.payment_method, pay.payment_provider,
       pay.amount AS payment_amount, pay.source_account, s.courier, s.shipping_status, s.recipient_name
FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products pr ON pr.product_id = i.product_id
LEFT JOIN cats ON cats.category_id = pr.category_id
LEFT JOIN payments pay ON pay.order_id = o.order_id
LEFT JOIN shipments s ON s.order_id = o.order_id
