-- uses: dim_customer, dim_product, dim_location, dim_payment_method, dim_device
WITH ord AS (
    SELECT so.order_id, so.order_date, so.total_amount, so.discount_amount, so.shipping_cost,
           so.net_amount, so.promo_id, so.is_flagged, dc.customer_id AS customer_key,
           dl.location_id AS location_key, dd.device_id AS device_key
    FROM shop_orders so
    LEFT JOIN dim_customer dc ON dc.source_customer_id = so.customer_id
    LEFT JOIN dim_location dl ON dl.city IS NOT DISTINCT FROM so.shipping_city
                             AND dl.province IS NOT DISTINCT FROM so.shipping_province
    LEFT JOIN dim_device dd ON dd.device_fingerprint = so.device_fingerprint
), itm AS (
    SELECT oi.order_item_id, oi.order_id, oi.quantity, oi.unit_price, dp.product_id AS product_key
    FROM order_items oi LEFT JOIN dim_product dp ON dp.source_product_id = oi.product_id
), pay AS (
    SELECT pa.payment_id, pa.order_id, pm.payment_method_id AS payment_key
    FROM payments pa
    LEFT JOIN dim_payment_method pm ON pm.payment_method IS NOT DISTINCT FROM pa.payment_method
                                   AND pm.payment_provider IS NOT DISTINCT FROM pa.payment_provider
), lines AS (
    SELECT ord.order_id, itm.order_item_id, pay.payment_id, sh.shipment_id, ord.customer_key,
           itm.product_key, CAST(year(ord.order_date) * 10000 + month(ord.order_date) * 100 + day(ord.order_date) AS INTEGER) AS date_key, ord.location_key, pay.payment_key,
           ord.device_key,
           CAST(CASE WHEN itm.order_item_id IS NULL THEN 1 ELSE itm.quantity END AS INTEGER) AS quantity,
           CAST(CASE WHEN itm.order_item_id IS NULL THEN ord.total_amount ELSE itm.unit_price END
                AS DECIMAL(15,2)) AS unit_price,
           ord.total_amount, ord.discount_amount, ord.shipping_cost, ord.net_amount,
           ord.promo_id IS NOT NULL AS has_promo, ord.promo_id, ord.is_flagged
    FROM ord
    LEFT JOIN itm ON itm.order_id = ord.order_id
    LEFT JOIN pay ON pay.order_id = ord.order_id
    LEFT JOIN shipments sh ON sh.order_id = ord.order_id
)
SELECT CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(chr(31), COALESCE(CAST(order_id AS VARCHAR), chr(0)), COALESCE(CAST(order_item_id AS VARCHAR), chr(0)), COALESCE(CAST(payment_id AS VARCHAR), chr(0)), COALESCE(CAST(shipment_id AS VARCHAR), chr(0)))), 1, 8))::BIGINT % 65536), order_id, order_item_id NULLS LAST, payment_id NULLS LAST,
                                        shipment_id NULLS LAST) AS BIGINT) AS transaction_id,
       order_id, customer_key, product_key, date_key, location_key, payment_key, device_key, quantity,
       unit_price, total_amount, discount_amount, shipping_cost, net_amount, has_promo, promo_id, is_flagged
FROM lines
