WITH gaps AS (
  SELECT *, created_at > LAG(created_at) OVER (PARTITION BY refund_to_account ORDER BY created_at, refund_id) + INTERVAL 24 HOURS AS late
  FROM refund_records WHERE refund_to_account IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE late) OVER (PARTITION BY refund_to_account ORDER BY created_at, refund_id) AS cluster FROM gaps
)
SELECT refund_to_account, MIN(created_at) AS started_at, MAX(created_at) AS ended_at, COUNT(*) AS refunds,
  COUNT(DISTINCT customer_id) AS customers, SUM(refund_amount) AS refund_amount, COUNT(*) FILTER (WHERE is_flagged) AS flagged_refunds
FROM numbered GROUP BY refund_to_account, cluster HAVING COUNT(*) >= 2
