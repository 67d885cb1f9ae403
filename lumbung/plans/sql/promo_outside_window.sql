SELECT o.order_id, o.promo_id, o.order_date, p.valid_from, p.valid_until, o.discount_amount, o.is_flagged
FROM shop_orders o JOIN promo_codes p ON p.promo_id = o.promo_id
WHERE o.order_date < p.valid_from OR o.order_date > p.valid_until
