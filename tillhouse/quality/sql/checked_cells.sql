-- One row per source row and column that some Silver check looks at, with the value as text.
-- uses: addresses, product_images, inventory, carriers
SELECT table_name, record_id, unnest(json_keys(cells)) AS column_name,
       unnest(cells ->> '$.*') AS cell
FROM (
    SELECT 'users', user_id, to_json(struct_pack(user_id)) FROM users
    UNION ALL SELECT 'addresses', address_id, to_json(struct_pack(address_id, user_id))
        FROM addresses
    UNION ALL SELECT 'categories', category_id,
        to_json(struct_pack(category_id, parent_category_id, slug)) FROM categories
    UNION ALL SELECT 'products', product_id, to_json(struct_pack(product_id, category_id, slug))
        FROM products
    UNION ALL SELECT 'product_variants', variant_id,
        to_json(struct_pack(variant_id, product_id, sku)) FROM product_variants
    UNION ALL SELECT 'product_images', image_id, to_json(struct_pack(image_id, product_id))
        FROM product_images
    UNION ALL SELECT 'inventory', variant_id, to_json(struct_pack(variant_id)) FROM inventory
    UNION ALL SELECT 'carriers', carrier_id, to_json(struct_pack(carrier_id, name)) FROM carriers
    UNION ALL SELECT 'carts', cart_id, to_json(struct_pack(cart_id, user_id, session_token, status))
        FROM carts
    UNION ALL SELECT 'cart_items', cart_id, to_json(struct_pack(cart_id, variant_id))
        FROM cart_items
    UNION ALL SELECT 'orders', order_id,
        to_json(struct_pack(order_id, user_id, order_number, status)) FROM shop_orders
    UNION ALL SELECT 'order_items', order_id, to_json(struct_pack(order_id, variant_id))
        FROM order_items
    UNION ALL SELECT 'order_status_history', history_id,
        to_json(struct_pack(history_id, order_id, status)) FROM order_status_history
    UNION ALL SELECT 'payments', payment_id,
        to_json(struct_pack(payment_id, order_id, currency, provider, status)) FROM payments
    UNION ALL SELECT 'shipments', shipment_id,
        to_json(struct_pack(shipment_id, order_id, carrier_id)) FROM shipments
    UNION ALL SELECT 'inventory_movements', movement_id,
        to_json(struct_pack(movement_id, variant_id, order_id, reason)) FROM inventory_movements
) records (table_name, record_id, cells)
