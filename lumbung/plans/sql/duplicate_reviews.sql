SELECT customer_id, product_id, review_text, COUNT(*) AS copies, MIN(review_id) AS first_review_id,
       MAX(review_id) AS last_review_id, COUNT(*) FILTER (WHERE is_flagged) AS flagged_copies,
       MIN(reviewed_at) AS first_at, MAX(reviewed_at) AS last_at
FROM product_reviews
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND review_text IS NOT NULL
GROUP BY customer_id, product_id, review_text HAVING COUNT(*) >= 2
