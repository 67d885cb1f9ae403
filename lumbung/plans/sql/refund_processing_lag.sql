SELECT refund_category, refund_status, COUNT(*) AS refunds, COUNT(processed_at) AS processed,
       AVG(CASE WHEN processed_at IS NOT NULL THEN (epoch_us(processed_at) - epoch_us(created_at)) / 3.6e9 END)
           AS avg_lag_hours,
       MAX(CASE WHEN processed_at IS NOT NULL THEN (epoch_us(processed_at) - epoch_us(created_at)) / 3.6e9 END)
           AS max_lag_hours,
       COUNT(*) FILTER (WHERE processed_at IS NOT NULL AND CAST(processed_at AS DATE) = CAST(created_at AS DATE))
           AS same_day,
       COUNT(*) FILTER (WHERE is_flagged) AS flagged
FROM refund_records GROUP BY refund_category, refund_status
