-- uses: inventory
FROM (
    SELECT 'cart_items', cart_id, variant_id FROM cart_items WHERE qty < 1
    UNION ALL SELECT 'order_items', order_id, variant_id FROM order_items
        WHERE qty < 1 OR least(unit_price, line_total) < 0 OR discount NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'inventory_movements', movement_id, NULL FROM inventory_movements
        WHERE quantity_delta = 0
    UNION ALL SELECT 'inventory', variant_id, NULL FROM inventory
        WHERE least(quantity_on_hand, quantity_reserved) < 0
    UNION ALL SELECT 'orders', order_id, NULL FROM shop_orders
        WHERE least(subtotal, discount_total, shipping_total, grand_total) < 0
    UNION ALL SELECT 'payments', payment_id, NULL FROM payments WHERE amount < 0
    UNION ALL SELECT 'product_variants', variant_id, NULL FROM product_variants WHERE price < 0
    UNION ALL SELECT 'shipments', shipment_id, NULL FROM shipments WHERE delivered_at < shipped_at
) offenders (table_name, record_id, variant_id)
