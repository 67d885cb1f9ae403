WITH ok AS (
    SELECT order_id, MIN(created_at) AS first_success_at FROM payments
    WHERE payment_status = 'success' GROUP BY order_id
), f AS (
    SELECT p.order_id, ok.first_success_at, COUNT(*) AS failed_before_success,
           COUNT(DISTINCT p.payment_method) AS methods_tried, MIN(p.created_at) AS first_failed_at
    FROM payments p JOIN ok ON ok.order_id = p.order_id
    WHERE p.payment_status = 'failed' AND p.created_at < ok.first_success_at
    GROUP BY p.order_id, ok.first_success_at
    HAVING COUNT(*) >= 2
)
SELECT f.order_id, o.customer_id, f.failed_before_success, f.methods_tried, f.first_failed_at,
       f.first_success_at, (epoch_us(f.first_success_at) - epoch_us(f.first_failed_at)) // 1000000
           AS seconds_to_success,
       o.net_amount, o.is_flagged
FROM f JOIN shop_orders o ON o.order_id = f.order_id
