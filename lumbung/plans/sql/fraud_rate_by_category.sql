WITH cats AS (
    SELECT c.category_id, c.category_name, COALESCE(p.category_name, c.category_name) AS parent_category
    FROM categories c LEFT JOIN categories p ON c.parent_category_id = p.category_id
)
SELECT cats.category_name, cats.parent_category, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE o.is_flagged) AS flagged_lines, CAST(COALESCE(SUM(i.subtotal), 0) AS DECIMAL(25,2)) AS subtotal,
       CAST(COALESCE(SUM(i.subtotal) FILTER (WHERE o.is_flagged), 0) AS DECIMAL(25,2)) AS flagged_subtotal,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE o.is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN cats ON cats.category_id = p.category_id
GROUP BY cats.category_name, cats.parent_category
