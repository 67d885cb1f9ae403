WITH attributes AS (
  SELECT o.order_id, c.account_type, o.shipping_province, p.payment_method, r.category_id, isodow(o.order_date) >= 6 AS weekend,
         COALESCE(o.is_flagged, FALSE) AS flagged
  FROM shop_orders o LEFT JOIN customers c USING (customer_id) LEFT JOIN payments p ON p.order_id = o.order_id
  LEFT JOIN order_items i ON i.order_id = o.order_id LEFT JOIN products r ON r.product_id = i.product_id
), counted AS (
  SELECT account_type, shipping_province, payment_method, category_id, weekend, COUNT(DISTINCT order_id) AS orders,
         COUNT(DISTINCT order_id) FILTER (WHERE flagged) AS flagged_orders
  FROM attributes GROUP BY CUBE (account_type, shipping_province, payment_method, category_id, weekend)
  HAVING (account_type IS NOT NULL OR GROUPING(account_type) = 1) AND (shipping_province IS NOT NULL OR GROUPING(shipping_province) = 1)
     AND (payment_method IS NOT NULL OR GROUPING(payment_method) = 1) AND (category_id IS NOT NULL OR GROUPING(category_id) = 1)
     AND (weekend IS NOT NULL OR GROUPING(weekend) = 1)
     AND GROUPING(account_type) + GROUPING(shipping_province) + GROUPING(payment_method) + GROUPING(category_id) + GROUPING(weekend) < 5
), whole AS (
  SELECT COUNT(*) AS orders, COUNT(*) FILTER (WHERE is_flagged) AS flagged FROM shop_orders
)
SELECT c.*, c.flagged_orders / c.orders AS fraud_rate, (c.flagged_orders / c.orders) / (w.flagged / w.orders) AS lift
FROM counted c, whole w
WHERE c.orders >= 50 AND w.flagged > 0 AND c.flagged_orders * w.orders >= 2 * c.orders * w.flagged
