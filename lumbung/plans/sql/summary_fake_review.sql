-- uses: fact_reviews
SELECT date_key, 'ALL' AS city, 'fake_review' AS fraud_type, COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE is_flagged) AS flagged_transactions, CAST(0 AS DECIMAL(15,2)) AS total_amount, CAST(0 AS DECIMAL(15,2)) AS fraud_amount, CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM fact_reviews
GROUP BY date_key
