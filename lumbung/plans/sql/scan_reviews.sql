SELECT * FROM product_reviews
