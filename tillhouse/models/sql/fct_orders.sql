SELECT o.order_id, strftime(timezone('UTC', o.ordered_at), '%Y%m%d')::BIGINT AS date_key,
       o.user_id AS customer_key, o.order_number, o.status, o.currency,
       o.subtotal, o.discount_total, o.shipping_total, o.grand_total,
       coalesce(sum(p.amount) FILTER (p.status = 'captured'), 0) AS recognized_revenue,
       coalesce(sum(p.amount) FILTER (p.status = 'refunded'), 0) AS refunded_amount,
       count(p.order_id) AS payment_count,
       count(*) FILTER (p.status = 'captured') AS captured_payment_count,
       count(*) FILTER (p.status = 'refunded') AS refunded_payment_count
FROM shop_orders o LEFT JOIN payments p ON p.order_id = o.order_id
GROUP BY ALL
