-- uses: addresses, product_images, inventory, carriers
SELECT unnest(counted) FROM (SELECT unnest([
    {table_name: 'addresses', row_count: (SELECT count(*) FROM addresses)},
    ('carriers', (SELECT count(*) FROM carriers)),
    ('cart_items', (SELECT count(*) FROM cart_items)),
    ('carts', (SELECT count(*) FROM carts)),
    ('categories', (SELECT count(*) FROM categories)),
    ('inventory', (SELECT count(*) FROM inventory)),
    ('inventory_movements', (SELECT count(*) FROM inventory_movements)),
    ('order_items', (SELECT count(*) FROM order_items)),
    ('order_status_history', (SELECT count(*) FROM order_status_history)),
    ('orders', (SELECT count(*) FROM shop_orders)),
    ('payments', (SELECT count(*) FROM payments)),
    ('product_images', (SELECT count(*) FROM product_images)),
    ('product_variants', (SELECT count(*) FROM product_variants)),
    ('products', (SELECT count(*) FROM products)),
    ('shipments', (SELECT count(*) FROM shipments)),
    ('users', (SELECT count(*) FROM users))
]) AS counted)
