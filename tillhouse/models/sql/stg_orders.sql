SELECT * EXCLUDE (ordered_at, created_at, updated_at),
       timezone('UTC', COLUMNS('(.+_at)$')) AS '\1_utc'
FROM shop_orders
