-- uses: table_row_counts, quality_report
WITH relations AS (
    SELECT unnest(['bronze', 'silver']) AS layer, * FROM table_row_counts
    UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'gold', 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'gold', 'fct_orders', count(*) FROM fct_orders
    UNION ALL SELECT 'gold', 'fct_order_items', count(*) FROM fct_order_items
)
SELECT layer, if(layer = 'silver', 'stg_', '') || table_name AS relation_name, row_count,
       count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
FROM relations JOIN quality_report USING (layer, table_name)
GROUP BY ALL
