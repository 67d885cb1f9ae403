WITH p AS (
    SELECT order_id, COUNT(*) AS successful_payments, SUM(amount) AS paid_total,
           COUNT(DISTINCT payment_method) AS methods
    FROM payments WHERE payment_status = 'success' GROUP BY order_id HAVING COUNT(*) >= 2
)
SELECT p.order_id, p.successful_payments, CAST(p.paid_total AS DECIMAL(25,2)) AS paid_total, o.net_amount,
       p.methods, o.is_flagged
FROM p JOIN shop_orders o ON o.order_id = p.order_id
