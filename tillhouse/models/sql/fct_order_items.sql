SELECT order_id, strftime(timezone('UTC', o.ordered_at), '%Y%m%d')::BIGINT AS date_key,
       o.user_id AS customer_key, i.variant_id AS product_key, o.status, o.currency,
       EXISTS (FROM payments p WHERE p.order_id = o.order_id AND p.status = 'captured')
           AS has_captured_payment,
       i.unit_price, i.qty::BIGINT AS qty, i.discount, i.line_total
FROM order_items i JOIN shop_orders o USING (order_id)
