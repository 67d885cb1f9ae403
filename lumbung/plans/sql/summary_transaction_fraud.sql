-- uses: fact_transactions, dim_location
SELECT f.date_key, l.city, 'transaction_fraud' AS fraud_type,
       COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE f.is_flagged) AS flagged_transactions, CAST(COALESCE(SUM(f.net_amount), 0) AS DECIMAL(15,2)) AS total_amount, CAST(COALESCE(SUM(f.net_amount) FILTER (WHERE f.is_flagged), 0) AS DECIMAL(15,2)) AS fraud_amount, CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE f.is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM fact_transactions f JOIN dim_location l ON l.location_id = f.location_key
GROUP BY f.date_key, l.city
