WITH pairs AS (
    SELECT DISTINCT payment_method, payment_provider FROM payments
    WHERE order_id IN (SELECT order_id FROM shop_orders)
)
SELECT CAST(row_number() OVER (ORDER BY (('0x' || substr(md5(concat_ws(chr(31), COALESCE(CAST(payment_method AS VARCHAR), chr(0)), COALESCE(CAST(payment_provider AS VARCHAR), chr(0)))), 1, 8))::BIGINT % 65536),
                                        payment_method NULLS LAST, payment_provider NULLS LAST) AS BIGINT)
           AS payment_method_id,
       payment_method, payment_provider,
       CASE payment_method WHEN 'credit_card' THEN 'card' WHEN 'bank_transfer' THEN 'transfer'
            WHEN 'virtual_account' THEN 'transfer' WHEN 'e_wallet' THEN 'digital' WHEN 'cod' THEN 'cash'
       END AS payment_type_category
FROM pairs
