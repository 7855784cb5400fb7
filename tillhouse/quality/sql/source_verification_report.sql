-- uses: verify_inventory_ledger, reconcile_order_totals, reconcile_item_totals
-- uses: verify_order_completeness
SELECT 'inventory_ledger' AS check_name, count(*) AS mismatches FROM verify_inventory_ledger
UNION ALL SELECT 'grand_total', count(*) FROM reconcile_order_totals
UNION ALL SELECT 'line_totals', count(*) FROM reconcile_item_totals
UNION ALL SELECT 'orders_have_lines', count(*)
    FROM verify_order_completeness WHERE problem = 'no_lines'
UNION ALL SELECT 'fulfilled_orders_paid', count(*)
    FROM verify_order_completeness WHERE problem = 'no_full_payment'
UNION ALL SELECT 'delivered_orders_shipped', count(*)
    FROM verify_order_completeness WHERE problem = 'no_shipment'
