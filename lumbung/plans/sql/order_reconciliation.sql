SELECT * FROM (
    SELECT o.order_id,
           CAST(o.total_amount - (SELECT SUM(i.subtotal) FROM order_items i WHERE i.order_id = o.order_id)
                AS DECIMAL(25,2)) AS items_difference,
           CAST(o.net_amount - (o.total_amount - COALESCE(o.discount_amount, 0) + COALESCE(o.shipping_cost, 0))
                AS DECIMAL(25,2)) AS net_difference,
           CAST((SELECT SUM(p.amount) FROM payments p
                 WHERE p.order_id = o.order_id AND p.payment_status IN ('success', 'refunded')) - o.net_amount
                AS DECIMAL(25,2)) AS paid_difference,
           o.is_flagged
    FROM shop_orders o)
WHERE items_difference <> 0 OR net_difference <> 0 OR paid_difference <> 0
