WITH sized AS (
  SELECT o.*, COALESCE((SELECT SUM(i.quantity) FROM order_items i WHERE i.order_id = o.order_id), 0) AS pieces
  FROM shop_orders o WHERE o.customer_id IS NOT NULL
)
SELECT o.order_id, o.customer_id, COUNT(*) AS earlier_orders, o.net_amount, MAX(p.net_amount) AS highest_amount_before,
       o.pieces, MAX(p.pieces) AS highest_pieces_before, o.is_flagged
FROM sized o JOIN sized p ON p.customer_id = o.customer_id AND p.order_date < o.order_date
GROUP BY o.order_id, o.customer_id, o.net_amount, o.pieces, o.is_flagged
HAVING COUNT(*) >= 3 AND (o.net_amount > 5 * MAX(p.net_amount) OR o.pieces > 5 * MAX(p.pieces))
