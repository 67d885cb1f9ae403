WITH m AS (
    SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS refunds,
           CAST(SUM(refund_amount) AS DECIMAL(25,2)) AS refund_amount
    FROM refund_records WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
), h AS (
    SELECT a.*,
           (SELECT date_diff('month', MIN(b.month), a.month) FROM m b
            WHERE b.customer_id = a.customer_id AND b.month < a.month) AS prior_months,
           (SELECT CAST(COALESCE(SUM(b.refunds), 0) AS BIGINT) FROM m b
            WHERE b.customer_id = a.customer_id AND b.month < a.month) AS prior_refunds
    FROM m a
)
SELECT customer_id, month, refunds, refund_amount, prior_months, prior_refunds FROM h
WHERE prior_months >= 1 AND refunds >= 2 AND refunds * prior_months > prior_refunds * 2
