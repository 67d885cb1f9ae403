WITH lines AS (
    SELECT i.order_item_id, i.order_id, i.product_id, i.unit_price, p.base_price, o.is_flagged,
           CASE WHEN p.base_price = 0 THEN NULL ELSE CAST(CAST((CASE WHEN (i.unit_price < 0) <> (p.base_price < 0) THEN -1 ELSE 1 END) * ((abs(CAST(i.unit_price * 100 AS HUGEINT)) * 20000 + abs(CAST(p.base_price * 100 AS HUGEINT))) // (2 * abs(CAST(p.base_price * 100 AS HUGEINT)))) AS BIGINT) * 0.0001 AS DECIMAL(10,4)) END AS price_ratio
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN products p ON p.product_id = i.product_id
)
SELECT order_item_id, order_id, product_id, unit_price, base_price, price_ratio, is_flagged
FROM lines WHERE price_ratio < 0.5
