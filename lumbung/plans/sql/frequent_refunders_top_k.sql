WITH c AS (
    SELECT customer_id, COUNT(*) AS refunds, CAST(SUM(refund_amount) AS DECIMAL(25,2)) AS refund_amount,
           COUNT(DISTINCT order_id) AS distinct_orders, COUNT(*) FILTER (WHERE is_flagged) AS flagged_refunds
    FROM refund_records WHERE customer_id IS NOT NULL GROUP BY customer_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY refunds DESC, refund_amount DESC, customer_id) AS INTEGER) AS rank, *
    FROM c
)
SELECT rank, customer_id, refunds, refund_amount, distinct_orders, flagged_refunds FROM ranked WHERE rank <= 100
