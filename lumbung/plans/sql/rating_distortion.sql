WITH per AS (
    SELECT product_id, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE is_flagged) AS flagged_reviews,
           SUM(rating) AS s, SUM(rating) FILTER (WHERE NOT COALESCE(is_flagged, FALSE)) AS cs,
           COUNT(*) FILTER (WHERE NOT COALESCE(is_flagged, FALSE)) AS cn
    FROM product_reviews WHERE product_id IS NOT NULL GROUP BY product_id
), m AS (
    SELECT product_id, reviews, flagged_reviews, CASE WHEN reviews = 0 THEN NULL ELSE CAST(CAST((CASE WHEN (s < 0) <> (reviews < 0) THEN -1 ELSE 1 END) * ((abs(CAST(s * 100 AS HUGEINT)) * 20000 + abs(CAST(reviews * 100 AS HUGEINT))) // (2 * abs(CAST(reviews * 100 AS HUGEINT)))) AS BIGINT) * 0.0001 AS DECIMAL(10,4)) END AS avg_rating,
           CASE WHEN cn = 0 THEN NULL ELSE CAST(CAST((CASE WHEN (cs < 0) <> (cn < 0) THEN -1 ELSE 1 END) * ((abs(CAST(cs * 100 AS HUGEINT)) * 20000 + abs(CAST(cn * 100 AS HUGEINT))) // (2 * abs(CAST(cn * 100 AS HUGEINT)))) AS BIGINT) * 0.0001 AS DECIMAL(10,4)) END AS avg_rating_unflagged
    FROM per
)
SELECT product_id, reviews, flagged_reviews, avg_rating, avg_rating_unflagged,
       CAST(avg_rating - avg_rating_unflagged AS DECIMAL(10,4)) AS distortion
FROM m
