WITH sold AS (
    SELECT DISTINCT i.product_id FROM order_items i
    WHERE i.product_id IS NOT NULL AND i.order_id IN (SELECT order_id FROM shop_orders)
), cats AS (
    SELECT c.category_id, c.category_name, COALESCE(p.category_name, c.category_name) AS parent_category
    FROM categories c LEFT JOIN categories p ON c.parent_category_id = p.category_id
)
SELECT CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(COALESCE(CAST(s.product_id AS VARCHAR), chr(0))), 1, 8))::BIGINT % 65536), s.product_id) AS BIGINT) AS product_id,
       s.product_id AS source_product_id, pr.product_name, cats.category_name,
       cats.parent_category AS subcategory_name, pr.base_price, TRUE AS is_active
FROM sold s
LEFT JOIN products pr ON pr.product_id = s.product_id
LEFT JOIN cats ON cats.category_id = pr.category_id
