SELECT v.variant_id AS product_key, v.product_id, v.sku, p.name AS product_name,
       v.name AS variant_name, p.category_id,
       (SELECT c.name FROM categories c WHERE c.category_id = p.category_id) AS category_name,
       v.price AS list_price, v.currency, p.is_active AS product_is_active,
       v.is_active AS variant_is_active
FROM product_variants v LEFT JOIN products p USING (product_id)
