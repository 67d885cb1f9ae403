SELECT p.payment_method, p.payment_provider,
       CASE p.payment_method WHEN 'credit_card' THEN 'card' WHEN 'bank_transfer' THEN 'transfer'
            WHEN 'virtual_account' THEN 'transfer' WHEN 'e_wallet' THEN 'digital' WHEN 'cod' THEN 'cash'
       END AS payment_type_category,
       COUNT(*) AS payments, COUNT(*) FILTER (WHERE p.is_flagged) AS flagged_payments,
       COUNT(*) FILTER (WHERE o.is_flagged) AS on_flagged_orders, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(25,2)) AS amount,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE (20000 * COUNT(*) FILTER (WHERE o.is_flagged) + COUNT(*)) // (2 * COUNT(*)) END * 0.0001 AS DECIMAL(5,4)) AS fraud_rate
FROM payments p JOIN shop_orders o ON o.order_id = p.order_id
GROUP BY p.payment_method, p.payment_provider
