WITH r AS (
    SELECT order_id, COUNT(*) AS refunds, SUM(refund_amount) AS refunded
    FROM refund_records WHERE refund_status IS DISTINCT FROM 'rejected' GROUP BY order_id
)
SELECT r.order_id, o.net_amount, r.refunds, CAST(r.refunded AS DECIMAL(25,2)) AS refunded,
       CAST(r.refunded - o.net_amount AS DECIMAL(25,2)) AS excess, o.is_flagged
FROM r JOIN shop_orders o ON o.order_id = r.order_id
WHERE r.refunded > o.net_amount
