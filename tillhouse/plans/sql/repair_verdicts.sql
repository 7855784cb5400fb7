-- Each source row with whether it is faulty and whether it is removed, spread to a fixed point.
-- uses: check_required_values, check_unique_values, check_relationships, check_accepted_values
-- uses: check_row_rules, reconcile_order_totals, reconcile_item_totals, audit_currencies
WITH RECURSIVE lines AS (
    SELECT 'cart_items' AS table_name, 'carts' AS parent, cart_id AS record_id, variant_id,
           qty < 1 OR count(*) OVER (PARTITION BY cart_id, variant_id) > 1
               OR cart_id NOT IN (SELECT cart_id FROM carts) AS is_wrong
    FROM cart_items
    UNION ALL
    SELECT 'order_items', 'orders', order_id, variant_id,
           (qty > 0 AND unit_price >= 0 AND line_total >= 0 AND discount BETWEEN 0 AND 1)
               IS NOT TRUE
               OR count(*) OVER (PARTITION BY order_id, variant_id) > 1
               OR order_id NOT IN (SELECT order_id FROM shop_orders)
    FROM order_items
),
judged_lines AS (
    SELECT *, is_wrong IS TRUE
               OR NOT EXISTS (FROM product_variants v WHERE v.variant_id = l.variant_id) AS faulty
    FROM lines l
),
keyed_faults AS (
    SELECT table_name, record_id FROM check_required_values
    UNION SELECT table_name, record_id FROM check_relationships
    UNION SELECT table_name, record_id FROM check_row_rules
    UNION SELECT table_name, record_id
        FROM checked_cells JOIN check_unique_values USING (table_name, column_name)
        WHERE cell = repeated_value
    UNION SELECT table_name, record_id
        FROM checked_cells JOIN check_accepted_values USING (table_name, column_name)
        WHERE cell = rejected_value
    UNION (SELECT 'product_images', image_id FROM product_images
        QUALIFY count(*) OVER (PARTITION BY product_id, sort_order) > 1)
    UNION SELECT 'orders', order_id FROM reconcile_order_totals
    UNION SELECT 'orders', order_id FROM reconcile_item_totals
    UNION SELECT if(source_relation = 'stg_payments', 'payments', 'orders'), record_id::BIGINT
        FROM audit_currencies
    UNION SELECT 'users', user_id FROM users WHERE is_active IS NULL OR created_at IS NULL
    UNION SELECT 'products', product_id FROM products WHERE is_active IS NULL
    UNION SELECT 'product_variants', variant_id FROM product_variants
        WHERE product_id IS NULL OR price IS NULL OR currency IS NULL OR is_active IS NULL
    UNION SELECT 'orders', order_id FROM shop_orders
        WHERE status IS NULL OR ordered_at IS NULL
           OR subtotal + discount_total + shipping_total + grand_total IS NULL
),
spreads AS (
    SELECT parent, cell::BIGINT AS parent_id, table_name, record_id
    FROM checked_cells JOIN foreign_keys USING (table_name, column_name)
    UNION ALL SELECT 'product_variants', variant_id, 'orders', order_id FROM order_items
),
removed AS (
    (
        FROM keyed_faults
        UNION SELECT 'orders', record_id FROM judged_lines WHERE faulty AND parent = 'orders'
    )
    UNION
    SELECT s.table_name, s.record_id
    FROM removed r JOIN spreads s ON s.parent = r.table_name AND s.parent_id = r.record_id
)
SELECT table_name, record_id,
       record_id IS NULL OR EXISTS (
           FROM keyed_faults f WHERE f.table_name = c.table_name AND f.record_id = c.record_id
       ) AS is_faulty,
       record_id IS NULL OR EXISTS (
           FROM removed r WHERE r.table_name = c.table_name AND r.record_id = c.record_id
       ) AS is_removed
FROM checked_cells c JOIN unique_columns USING (table_name, column_name)
WHERE ends_with(column_name, '_id')
UNION ALL
SELECT table_name, record_id, faulty,
       faulty
           OR EXISTS (FROM removed r WHERE r.table_name = l.parent AND r.record_id = l.record_id)
           OR variant_id IN (SELECT record_id FROM removed WHERE table_name = 'product_variants')
FROM judged_lines l
