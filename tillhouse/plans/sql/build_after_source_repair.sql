-- uses: repair_verdicts, daily_gated_build
WITH kept AS (FROM repair_verdicts WHERE NOT is_removed),
repaired (table_name, row_count) AS (
    SELECT 'dim_customer', count(*) FROM kept WHERE table_name = 'users'
    UNION ALL SELECT 'dim_product', count(*) FROM kept WHERE table_name = 'product_variants'
    UNION ALL SELECT 'fct_orders', count(*) FROM kept WHERE table_name = 'orders'
    UNION ALL SELECT 'fct_order_items', count(*) FROM kept WHERE table_name = 'order_items'
    UNION ALL SELECT 'dim_date', count(DISTINCT timezone('UTC', ordered_at)::DATE)
        FROM shop_orders JOIN kept ON table_name = 'orders' AND record_id = order_id
),
second_run AS (SELECT min(layer) AS failed_layer FROM daily_gated_build WHERE status = 'failed')
SELECT 1 AS run_number, table_name, 'passed' AS run_status, NULL AS failed_layer, row_count
FROM repaired
UNION ALL
SELECT 2, table_name, if(failed_layer IS NULL, 'passed', 'failed'), failed_layer,
       if(failed_layer IS NULL, raw.row_count, repaired.row_count)
FROM repaired JOIN daily_advisory_build raw ON relation_name = table_name, second_run
