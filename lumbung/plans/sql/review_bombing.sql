WITH d AS (
    SELECT product_id, CAST(reviewed_at AS DATE) AS review_day, COUNT(*) AS reviews,
           COUNT(*) FILTER (WHERE rating <= 2) AS low_ratings, COUNT(*) FILTER (WHERE is_flagged) AS flagged,
           COUNT(*) FILTER (WHERE review_source = 'api_import') AS api_imports,
           AVG(CAST(rating AS DOUBLE)) AS avg_rating
    FROM product_reviews WHERE product_id IS NOT NULL AND reviewed_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.product_id, a.review_day, a.reviews, a.low_ratings, a.flagged, a.api_imports,
       (SELECT CAST(SUM(b.reviews) AS BIGINT) FROM d b
        WHERE b.product_id = a.product_id AND b.review_day BETWEEN a.review_day - 6 AND a.review_day)
           AS trailing_7d,
       a.avg_rating
FROM d a
