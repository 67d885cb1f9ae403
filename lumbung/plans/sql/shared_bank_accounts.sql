WITH links AS (
    SELECT bank_account AS account, customer_id FROM customers
    WHERE bank_account IS NOT NULL AND customer_id IS NOT NULL
    UNION
    SELECT refund_to_account, customer_id FROM refund_records
    WHERE refund_to_account IS NOT NULL AND customer_id IS NOT NULL
), shared AS (
    SELECT account, COUNT(*) AS customers FROM links GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT s.account, s.customers,
       (SELECT COUNT(DISTINCT c.customer_id) FROM customers c WHERE c.bank_account = s.account) AS profile_customers,
       (SELECT COUNT(*) FROM refund_records r WHERE r.refund_to_account = s.account) AS refunds,
       (SELECT CAST(COALESCE(SUM(r.refund_amount), 0) AS DECIMAL(25,2)) FROM refund_records r
        WHERE r.refund_to_account = s.account) AS refund_amount,
       (SELECT COUNT(*) FILTER (WHERE r.is_flagged) FROM refund_records r
        WHERE r.refund_to_account = s.account) AS flagged_refunds
FROM shared s
