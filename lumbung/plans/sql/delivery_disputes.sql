WITH d AS (
    SELECT order_id, COUNT(*) AS delivered_shipments, MAX(delivered_at) AS last_delivered_at,
           COUNT(delivery_proof) AS proofs
    FROM shipments WHERE shipping_status = 'delivered' GROUP BY order_id
)
SELECT r.refund_id, r.order_id, r.customer_id, r.refund_amount, d.delivered_shipments, d.last_delivered_at,
       d.proofs, r.is_flagged
FROM refund_records r JOIN d ON d.order_id = r.order_id
WHERE r.refund_category = 'not_received'
