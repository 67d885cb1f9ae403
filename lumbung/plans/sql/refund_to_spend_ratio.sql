WITH r AS (
    SELECT customer_id, COUNT(*) AS refunds, CAST(SUM(refund_amount) AS DECIMAL(25,2)) AS refund_amount
    FROM refund_records WHERE customer_id IS NOT NULL GROUP BY customer_id
), s AS (
    SELECT customer_id, SUM(net_amount) AS spent FROM shop_orders GROUP BY customer_id
), j AS (
    SELECT r.customer_id, r.refunds, r.refund_amount, CAST(COALESCE(s.spent, 0) AS DECIMAL(25,2)) AS spent
    FROM r LEFT JOIN s ON s.customer_id = r.customer_id
)
SELECT customer_id, refunds, refund_amount, spent, CASE WHEN spent = 0 THEN NULL ELSE CAST(CAST((CASE WHEN (refund_amount < 0) <> (spent < 0) THEN -1 ELSE 1 END) * ((abs(CAST(refund_amount * 100 AS HUGEINT)) * 20000 + abs(CAST(spent * 100 AS HUGEINT))) // (2 * abs(CAST(spent * 100 AS HUGEINT)))) AS BIGINT) * 0.0001 AS DECIMAL(20,4)) END AS ratio
FROM j
