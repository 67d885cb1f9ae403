SELECT COALESCE(o.is_flagged, FALSE) AS order_flag,
       COALESCE((SELECT bool_or(COALESCE(p.is_flagged, FALSE)) FROM payments p WHERE p.order_id = o.order_id), FALSE) AS payment_flag,
       COALESCE((SELECT bool_or(COALESCE(s.is_flagged, FALSE)) FROM shipments s WHERE s.order_id = o.order_id), FALSE) AS shipment_flag,
       COALESCE((SELECT bool_or(COALESCE(r.is_flagged, FALSE)) FROM refund_records r WHERE r.order_id = o.order_id), FALSE) AS refund_flag,
       COUNT(*) AS orders, CAST(COALESCE(SUM(o.net_amount), 0) AS DECIMAL(25,2)) AS net_amount
FROM shop_orders o GROUP BY 1, 2, 3, 4
