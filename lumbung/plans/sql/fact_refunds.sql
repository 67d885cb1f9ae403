-- uses: dim_customer, dim_payment_method, extract_refunds
SELECT e.refund_id, e.order_id, dc.customer_id AS customer_key, CAST(year(e.processed_at) * 10000 + month(e.processed_at) * 100 + day(e.processed_at) AS INTEGER) AS date_key,
       CASE WHEN e.payment_id IS NOT NULL THEN pm.payment_method_id END AS payment_key,
       e.refund_amount, e.refund_category, e.refund_reason,
       COALESCE(e.refund_to_account <> e.customer_bank_account, FALSE) AS refund_to_different_account,
       e.is_flagged
FROM extract_refunds e
JOIN dim_customer dc ON dc.source_customer_id = e.customer_id
LEFT JOIN dim_payment_method pm ON pm.payment_method IS NOT DISTINCT FROM e.payment_method
                               AND pm.payment_provider IS NOT DISTINCT FROM e.payment_provider
