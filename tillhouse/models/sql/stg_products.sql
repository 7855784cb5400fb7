SELECT * EXCLUDE (product_images, created_at, updated_at, deleted_at),
       timezone('UTC', COLUMNS('(.+_at)$')) AS '\1_utc'
FROM products
