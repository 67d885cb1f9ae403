-- uses: fact_reviews
SELECT 'fact_reviews' AS table_name, 'range:rating' AS rule,
       COUNT(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS violations FROM fact_reviews
UNION ALL
SELECT 'product_reviews', 'range:rating', COUNT(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) FROM product_reviews
UNION ALL
SELECT 'order_items', 'range:quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM order_items
