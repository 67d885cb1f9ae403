-- uses: dim_customer, dim_product, dim_device
SELECT r.review_id, dp.product_id AS product_key, dc.customer_id AS customer_key,
       CAST(year(r.reviewed_at) * 10000 + month(r.reviewed_at) * 100 + day(r.reviewed_at) AS INTEGER) AS date_key, dd.device_id AS device_key, r.rating, r.review_source,
       r.is_verified, r.is_flagged
FROM product_reviews r
JOIN dim_customer dc ON dc.source_customer_id = r.customer_id
JOIN dim_product dp ON dp.source_product_id = r.product_id
LEFT JOIN dim_device dd ON dd.device_fingerprint = r.device_fingerprint
