SELECT o.order_id, o.customer_id, c.city AS home_city, o.shipping_city, o.net_amount, o.is_flagged
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.shipping_city IS NOT NULL AND c.city IS NOT NULL
  AND lower(regexp_replace(c.city, '^\s+|\s+$', '', 'g')) <> lower(regexp_replace(o.shipping_city, '^\s+|\s+$', '', 'g'))
