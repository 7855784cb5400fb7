WITH judged AS (
    SELECT order_id,
           CASE
               WHEN order_number IS NULL OR status IS NULL OR ordered_at IS NULL
                   OR subtotal + discount_total + shipping_total + grand_total IS NULL
                   THEN 'missing_value'
               WHEN NOT EXISTS (FROM users u WHERE u.user_id = o.user_id) THEN 'unknown_customer'
               WHEN NOT regexp_full_match(coalesce(currency, ''), '[A-Z]{3}') THEN 'bad_currency'
               WHEN least(subtotal, discount_total, shipping_total, grand_total) < 0
                   OR grand_total + discount_total <> subtotal + shipping_total THEN 'bad_total'
               WHEN (
                   SELECT count(*) = 0 OR count(DISTINCT v.variant_id) < count(*)
                   FROM order_items i LEFT JOIN product_variants v ON v.variant_id = i.variant_id
                   WHERE i.order_id = o.order_id
               ) THEN 'bad_lines'
               WHEN EXISTS (
                   FROM payments p
                   WHERE p.order_id = o.order_id
                     AND (p.amount < 0 OR p.currency IS DISTINCT FROM o.currency)
               ) THEN 'bad_payment'
           END AS reason
    FROM shop_orders o
)
SELECT order_id, reason IS NULL AS published, reason,
       (SELECT count(*) FROM order_items i WHERE i.order_id = j.order_id) AS line_count,
       (SELECT count(*) FROM payments p WHERE p.order_id = j.order_id) AS payment_count
FROM judged j
