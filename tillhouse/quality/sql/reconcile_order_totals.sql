SELECT order_id, currency, grand_total,
       (subtotal::DECIMAL(38, 2) - discount_total + shipping_total) AS expected_total,
       grand_total - expected_total AS difference
FROM shop_orders
WHERE difference <> 0
