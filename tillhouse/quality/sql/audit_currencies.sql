SELECT 'invalid_currency_code' AS violation, source_relation, id::VARCHAR AS record_id, currency
FROM (
    SELECT 'fct_orders', order_id, currency FROM shop_orders
    UNION ALL SELECT 'fct_order_items', order_id, currency
        FROM order_items JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'stg_payments', payment_id, currency FROM payments
) records (source_relation, id, currency)
WHERE NOT regexp_full_match(coalesce(currency, ''), '[A-Z]{3}')
UNION ALL
SELECT 'payment_order_currency_mismatch', 'stg_payments', payment_id::VARCHAR, p.currency
FROM payments p JOIN shop_orders o ON o.order_id = p.order_id AND o.currency <> p.currency
