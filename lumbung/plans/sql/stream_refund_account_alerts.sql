SELECT r.refund_id, r.customer_id, r.order_id, r.refund_to_account, c.bank_account, r.refund_amount, r.is_flagged
FROM refund_records r JOIN customers c ON c.customer_id = r.customer_id
WHERE r.refund_to_account IS NOT NULL AND c.bank_account IS NOT NULL AND r.refund_to_account <> c.bank_account
