-- uses: quality_report
SELECT *, (SELECT count(*) FROM quality_report WHERE layer = 'gold' AND NOT passed) AS checks_failed
FROM (
    SELECT 'fct_orders', currency, count(*), sum(recognized_revenue) FROM fct_orders GROUP BY 2
    UNION ALL SELECT 'fct_order_items', currency, count(*), coalesce(sum(line_total), 0)
        FROM fct_order_items GROUP BY 2
    UNION ALL SELECT 'dim_customer', NULL, count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_date', NULL, count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_product', NULL, count(*), NULL FROM dim_product
) totals (table_name, currency, row_count, amount)
