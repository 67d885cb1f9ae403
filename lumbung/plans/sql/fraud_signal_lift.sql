-- uses: new_account_orders, geo_mismatch, suspicious_pricing, promo_outside_window, duplicate_payments, promo_stacking, account_takeover_signals, shared_devices
WITH found AS (
  SELECT order_id, 'new_account_orders' AS signal FROM new_account_orders UNION SELECT order_id, 'geo_mismatch' FROM geo_mismatch
  UNION SELECT order_id, 'suspicious_pricing' FROM suspicious_pricing UNION SELECT order_id, 'promo_outside_window' FROM promo_outside_window
  UNION SELECT order_id, 'duplicate_payments' FROM duplicate_payments UNION SELECT order_id, 'promo_stacking' FROM promo_stacking
  UNION SELECT order_id, 'account_takeover_signals' FROM account_takeover_signals
  UNION SELECT order_id, 'shared_devices' FROM shop_orders WHERE device_fingerprint IN (SELECT device_fingerprint FROM shared_devices)
), named AS (
  SELECT order_id, signal FROM found UNION SELECT order_id, 'any' FROM found
  UNION SELECT order_id, 'none' FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM found)
), signals AS (
  SELECT UNNEST(['new_account_orders', 'geo_mismatch', 'suspicious_pricing', 'promo_outside_window', 'duplicate_payments', 'promo_stacking',
                 'account_takeover_signals', 'shared_devices', 'any', 'none']) AS signal
), counted AS (
  SELECT s.signal, COUNT(o.order_id) AS orders, COUNT(*) FILTER (WHERE o.is_flagged) AS flagged_orders
  FROM signals s LEFT JOIN named n USING (signal) LEFT JOIN shop_orders o ON o.order_id = n.order_id GROUP BY s.signal
), whole AS (
  SELECT COUNT(*) AS orders, COUNT(*) FILTER (WHERE is_flagged) AS flagged FROM shop_orders
)
SELECT signal, c.orders, flagged_orders, flagged_orders / NULLIF(c.orders, 0) AS fraud_rate,
  flagged_orders / NULLIF(c.orders, 0) / NULLIF(flagged / NULLIF(w.orders, 0), 0) AS lift, flagged_orders / NULLIF(flagged, 0) AS caught_share
FROM counted c, whole w
