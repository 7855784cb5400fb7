-- uses: unique_columns
FROM unique_columns
UNION ALL
SELECT table_name, unnest(names)
FROM (VALUES
    ('cart_items', ['cart_id', 'variant_id']), ('orders', ['user_id']),
    ('order_items', ['order_id', 'variant_id']), ('order_status_history', ['order_id']),
    ('payments', ['order_id', 'currency']), ('shipments', ['order_id', 'carrier_id']),
    ('inventory_movements', ['variant_id'])
) declared (table_name, names)
