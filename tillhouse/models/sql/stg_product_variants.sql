SELECT * EXCLUDE (inventory, created_at, updated_at),
       timezone('UTC', COLUMNS('(.+_at)$')) AS '\1_utc'
FROM product_variants
