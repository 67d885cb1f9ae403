WITH j AS (
    SELECT o.order_id, o.promo_id, p.discount_type, o.total_amount, o.discount_amount, o.is_flagged,
           CASE WHEN p.discount_type = 'percentage' THEN ROUND(o.total_amount * p.discount_value * 0.01, 2)
                WHEN p.discount_type = 'fixed' THEN p.discount_value END AS raw,
           p.max_discount, p.min_purchase
    FROM shop_orders o JOIN promo_codes p ON p.promo_id = o.promo_id
), a AS (
    SELECT *, CAST(CASE WHEN raw IS NOT NULL AND min_purchase IS NOT NULL AND total_amount < min_purchase THEN 0
                        WHEN max_discount IS NULL THEN raw
                        WHEN raw < max_discount THEN raw ELSE max_discount END AS DECIMAL(25,2)) AS allowed_discount
    FROM j
)
SELECT order_id, promo_id, discount_type, total_amount, discount_amount, allowed_discount,
       CAST(COALESCE(discount_amount, 0) - allowed_discount AS DECIMAL(25,2)) AS excess, is_flagged
FROM a WHERE COALESCE(discount_amount, 0) > allowed_discount
