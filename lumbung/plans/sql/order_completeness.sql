WITH i AS (SELECT order_id, COUNT(*) AS n FROM order_items GROUP BY 1),
p AS (SELECT order_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE payment_status = 'success') AS ok
      FROM payments GROUP BY 1),
s AS (SELECT order_id, COUNT(*) AS n FROM shipments GROUP BY 1),
r AS (SELECT order_id, COUNT(*) AS n FROM refund_records GROUP BY 1)
SELECT o.order_id, COALESCE(i.n, 0) AS items, COALESCE(p.n, 0) AS payments,
       COALESCE(p.ok, 0) AS successful_payments, COALESCE(s.n, 0) AS shipments, COALESCE(r.n, 0) AS refunds,
       greatest(COALESCE(i.n, 0), 1) * greatest(COALESCE(p.n, 0), 1) * greatest(COALESCE(s.n, 0), 1) AS fact_rows
FROM shop_orders o
LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
LEFT JOIN s ON s.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id
