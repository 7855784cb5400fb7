SELECT unnest(children) AS table_name, parent_key AS column_name, parent, parent_key
FROM (VALUES
    ('users', 'user_id', ['addresses', 'carts', 'orders']),
    ('categories', 'category_id', ['products']),
    ('products', 'product_id', ['product_variants', 'product_images']),
    ('product_variants', 'variant_id',
        ['inventory', 'cart_items', 'order_items', 'inventory_movements']),
    ('carts', 'cart_id', ['cart_items']),
    ('orders', 'order_id',
        ['order_items', 'order_status_history', 'payments', 'shipments', 'inventory_movements']),
    ('carriers', 'carrier_id', ['shipments'])
) declared (parent, parent_key, children)
UNION ALL
SELECT 'categories', 'parent_category_id', 'categories', 'category_id'
