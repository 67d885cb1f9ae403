WITH o AS (
    SELECT customer_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE is_flagged) AS flagged_orders,
           SUM(net_amount) AS net_spent, COUNT(DISTINCT device_fingerprint) AS devices
    FROM shop_orders GROUP BY customer_id
), r AS (
    SELECT r.customer_id, COUNT(*) AS refunds, SUM(r.refund_amount) AS refund_amount,
           COUNT(*) FILTER (WHERE r.refund_to_account <> c.bank_account) AS refunds_to_other_account
    FROM refund_records r JOIN customers c ON c.customer_id = r.customer_id GROUP BY r.customer_id
), v AS (
    SELECT customer_id, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE is_flagged) AS flagged_reviews
    FROM product_reviews GROUP BY customer_id
)
SELECT c.customer_id, COALESCE(o.orders, 0) AS orders, COALESCE(o.flagged_orders, 0) AS flagged_orders,
       CAST(COALESCE(o.net_spent, 0) AS DECIMAL(25,2)) AS net_spent, COALESCE(r.refunds, 0) AS refunds,
       CAST(COALESCE(r.refund_amount, 0) AS DECIMAL(25,2)) AS refund_amount,
       COALESCE(r.refunds_to_other_account, 0) AS refunds_to_other_account, COALESCE(o.devices, 0) AS devices,
       COALESCE(v.reviews, 0) AS reviews, COALESCE(v.flagged_reviews, 0) AS flagged_reviews
FROM customers c
LEFT JOIN o ON o.customer_id = c.customer_id
LEFT JOIN r ON r.customer_id = c.customer_id
LEFT JOIN v ON v.customer_id = c.customer_id
