-- uses: product_images
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'cart_items', cart_id, variant_id FROM cart_items
    UNION ALL SELECT 'order_items', order_id, variant_id FROM order_items
    UNION ALL SELECT 'product_images', product_id, sort_order FROM product_images
) pairs (table_name, first_key, second_key)
GROUP BY ALL
HAVING occurrences > 1
