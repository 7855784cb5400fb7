SELECT order_id, 'no_lines' AS problem, status
FROM shop_orders ANTI JOIN order_items USING (order_id)
UNION ALL
SELECT order_id, 'no_full_payment', o.status
FROM shop_orders o
ANTI JOIN payments p ON p.order_id = o.order_id AND p.status = 'captured' AND amount = grand_total
WHERE o.status IN ('paid', 'processing', 'shipped', 'delivered')
UNION ALL
SELECT order_id, 'no_shipment', status
FROM shop_orders ANTI JOIN shipments USING (order_id)
WHERE status = 'delivered'
