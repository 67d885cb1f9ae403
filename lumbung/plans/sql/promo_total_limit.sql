WITH u AS (SELECT promo_id, COUNT(DISTINCT usage_id) AS usages FROM promo_usage GROUP BY promo_id),
o AS (SELECT promo_id, COUNT(*) AS orders, SUM(COALESCE(discount_amount, 0)) AS d
      FROM shop_orders WHERE promo_id IS NOT NULL GROUP BY promo_id)
SELECT p.promo_id, p.promo_code, p.usage_limit_total, COALESCE(u.usages, 0) AS usages,
       COALESCE(o.orders, 0) AS orders, CAST(COALESCE(o.d, 0) AS DECIMAL(25,2)) AS discount_total,
       CASE WHEN p.usage_limit_total IS NULL THEN NULL ELSE COALESCE(u.usages, 0) > p.usage_limit_total END
           AS over_limit
FROM promo_codes p LEFT JOIN u ON u.promo_id = p.promo_id LEFT JOIN o ON o.promo_id = p.promo_id
