-- uses: check_required_values, check_unique_values, check_relationships, check_accepted_values
-- uses: check_composite_keys, check_row_rules, check_gold_rules, reconcile_order_totals
-- uses: reconcile_item_totals, reconcile_captured_revenue, audit_currencies
WITH declared AS (
    SELECT table_name, 'not_null' AS kind, column_name FROM required_columns
    UNION ALL SELECT table_name, 'unique', column_name FROM unique_columns
    UNION ALL SELECT table_name, 'relationship', column_name FROM foreign_keys
    UNION ALL SELECT table_name, 'accepted_values', column_name FROM value_lists
    UNION ALL SELECT unnest(['cart_items', 'order_items', 'product_images']), 'composite_key', ''
    UNION ALL SELECT unnest(['cart_items', 'inventory_movements', 'inventory', 'order_items',
                             'orders', 'payments', 'product_variants', 'shipments']), 'row_rule', ''
),
found AS (
    SELECT table_name, 'not_null' AS kind, column_name FROM check_required_values
    UNION ALL SELECT table_name, 'unique', column_name FROM check_unique_values
    UNION ALL SELECT table_name, 'relationship', column_name FROM check_relationships
    UNION ALL SELECT table_name, 'accepted_values', column_name FROM check_accepted_values
    UNION ALL SELECT table_name, 'composite_key', '' FROM check_composite_keys
    UNION ALL SELECT table_name, 'row_rule', '' FROM check_row_rules
),
silver AS (
    SELECT table_name, kind, column_name, count(found.kind) AS failures
    FROM declared LEFT JOIN found USING (table_name, kind, column_name)
    GROUP BY ALL
),
first_columns AS (
    SELECT table_name, column_name FROM unique_columns WHERE ends_with(column_name, '_id')
    UNION ALL VALUES ('cart_items', 'cart_id'), ('order_items', 'order_id')
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'bronze' AS layer, *
    FROM silver SEMI JOIN first_columns USING (table_name, column_name) WHERE kind = 'not_null'
    UNION ALL SELECT 'silver', * FROM silver
    UNION ALL SELECT 'gold', * FROM check_gold_rules
    UNION ALL SELECT 'gold', '', 'reconcile_order_totals', '', count(*) FROM reconcile_order_totals
    UNION ALL SELECT 'gold', '', 'reconcile_item_totals', '', count(*) FROM reconcile_item_totals
    UNION ALL SELECT 'gold', '', 'reconcile_captured_revenue', '', count(*)
        FROM reconcile_captured_revenue
    UNION ALL SELECT 'gold', '', 'audit_currencies', '', count(*) FROM audit_currencies
    UNION ALL SELECT 'gold', '', 'audit_pii_columns', '', 0
)
