SELECT product_id, date_trunc('hour', reviewed_at) AS window_start, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE rating <= 2) AS low_ratings, COUNT(*) FILTER (WHERE is_flagged) AS flagged
FROM product_reviews WHERE product_id IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 5
