SELECT c.category_id, c.category_name, COALESCE(p.category_name, c.category_name) AS parent_category
FROM categories c LEFT JOIN categories p ON c.parent_category_id = p.category_id
