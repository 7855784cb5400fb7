SELECT table_name, unnest(names) AS column_name
FROM (VALUES
    ('users', ['user_id']), ('addresses', ['address_id']), ('categories', ['category_id', 'slug']),
    ('products', ['product_id', 'slug']), ('product_variants', ['variant_id', 'sku']),
    ('product_images', ['image_id']), ('inventory', ['variant_id']),
    ('carriers', ['carrier_id', 'name']), ('carts', ['cart_id', 'session_token']),
    ('orders', ['order_id', 'order_number']), ('order_status_history', ['history_id']),
    ('payments', ['payment_id']), ('shipments', ['shipment_id']),
    ('inventory_movements', ['movement_id'])
) declared (table_name, names)
