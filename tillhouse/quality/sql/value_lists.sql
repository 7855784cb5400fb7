SELECT unnest(owners) AS table_name, column_name, string_split(words, ' ') AS accepted
FROM (VALUES
    (['carts'], 'status', 'active converted abandoned'),
    (['orders', 'order_status_history'], 'status',
        'pending paid processing shipped delivered cancelled'),
    (['payments'], 'provider', 'card paypal bank_transfer'),
    (['payments'], 'status', 'pending authorized captured failed refunded'),
    (['inventory_movements'], 'reason', 'restock sale return adjustment')
) declared (owners, column_name, words)
