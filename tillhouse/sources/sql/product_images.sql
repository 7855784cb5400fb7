SELECT i.image_id, product_id, i.* EXCLUDE (image_id)
FROM (SELECT product_id, unnest(products.product_images) AS i FROM products)
WHERE i IS NOT NULL
