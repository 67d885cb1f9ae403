SELECT o.order_id, o.customer_id, COUNT(DISTINCT p.promo_id) AS promos,
       COUNT(DISTINCT CASE WHEN p.can_stack IS NOT TRUE THEN p.promo_id END) AS unstackable_promos,
       o.discount_amount, o.net_amount, o.is_flagged
FROM order_promos u JOIN promo_codes p ON p.promo_id = u.promo_id JOIN shop_orders o ON o.order_id = u.order_id
GROUP BY o.order_id, o.customer_id, o.discount_amount, o.net_amount, o.is_flagged
HAVING COUNT(DISTINCT p.promo_id) >= 2 AND COUNT(DISTINCT CASE WHEN p.can_stack IS NOT TRUE THEN p.promo_id END) >= 1
