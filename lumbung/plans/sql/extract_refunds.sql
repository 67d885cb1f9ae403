SELECT r.refund_id, p.payment_id, r.order_id, r.customer_id, r.refund_amount, r.refund_reason,
       r.refund_category, r.refund_to_account, r.refund_to_bank, r.refund_status, r.processed_by,
       r.processed_at, r.is_flagged, r.created_at, p.payment_method, p.payment_provider,
       c.bank_account AS customer_bank_account
FROM refund_records r
LEFT JOIN (SELECT payment_id, order_id, payment_method, payment_provider FROM payments
           WHERE order_id IN (SELECT order_id FROM shop_orders)) p ON p.order_id = r.order_id
LEFT JOIN customers c ON c.customer_id = r.customer_id
