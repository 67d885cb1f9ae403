WITH r AS (
    SELECT shipping_city AS raw, 1 AS o, 0 AS c FROM shop_orders WHERE shipping_city IS NOT NULL
    UNION ALL
    SELECT city, 0, 1 FROM customers WHERE city IS NOT NULL
)
SELECT lower(regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_city, COUNT(DISTINCT raw) AS spellings,
       CAST(SUM(o) AS BIGINT) AS order_rows, CAST(SUM(c) AS BIGINT) AS customer_rows
FROM r GROUP BY 1 HAVING COUNT(DISTINCT raw) >= 2
