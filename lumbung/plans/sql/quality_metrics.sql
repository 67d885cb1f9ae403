-- uses: fact_transactions, fact_reviews, fact_refunds
SELECT (SELECT COUNT(*) FILTER (WHERE is_flagged) FROM fact_transactions) AS flagged_transactions,
       (SELECT COUNT(*) FILTER (WHERE is_flagged) FROM fact_reviews) AS flagged_reviews,
       (SELECT COUNT(device_key) FROM fact_reviews) AS reviews_with_device,
       (SELECT CASE WHEN MIN(date_key) IS NULL THEN NULL
                    ELSE CAST(MIN(date_key) AS VARCHAR) || ' to ' || CAST(MAX(date_key) AS VARCHAR) END
        FROM fact_refunds) AS refund_date_range,
       (SELECT COUNT(*) FILTER (WHERE refund_to_different_account) FROM fact_refunds) AS refunds_to_diff_account,
       (SELECT CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(25,2)) FROM fact_transactions) AS total_revenue
