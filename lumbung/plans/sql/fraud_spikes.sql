-- uses: summary_transaction_fraud_by_order, summary_fake_review, summary_refund_abuse
WITH daily AS (
  SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM (FROM summary_transaction_fraud_by_order UNION ALL BY NAME FROM summary_fake_review UNION ALL BY NAME FROM summary_refund_abuse)
  WHERE date_key IS NOT NULL
), calendar AS (
  SELECT UNNEST(generate_series(1, 28)) AS back
), past AS (
  SELECT d.date_key, d.city, d.fraud_type, AVG(COALESCE(p.flagged_transactions, 0)) AS expected, STDDEV_POP(COALESCE(p.flagged_transactions, 0)) AS deviation
  FROM daily d CROSS JOIN calendar c
  LEFT JOIN daily p ON p.city = d.city AND p.fraud_type = d.fraud_type AND p.day = d.day - CAST(c.back AS INTEGER)
  WHERE d.flagged_transactions >= 3
  GROUP BY d.date_key, d.city, d.fraud_type
), begins AS (
  SELECT fraud_type, MIN(day) AS first_day FROM daily GROUP BY fraud_type
)
SELECT d.date_key, d.city, d.fraud_type, d.flagged_transactions, d.total_transactions, d.fraud_amount, p.expected, p.deviation
FROM daily d JOIN past p USING (date_key, city, fraud_type) JOIN begins b USING (fraud_type)
WHERE d.day >= b.first_day + 28 AND d.flagged_transactions > p.expected + 3 * p.deviation
