SELECT DISTINCT o.order_id, ordered_at, payment_id, amount, p.created_at AS paid_at
FROM shop_orders o
LEFT JOIN payments p
    ON p.order_id = o.order_id AND p.status = 'captured'
   AND p.created_at BETWEEN ordered_at AND ordered_at + INTERVAL 72 HOURS
WHERE ordered_at IS NOT NULL
