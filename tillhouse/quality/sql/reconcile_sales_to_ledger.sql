WITH ordered AS (
    SELECT order_id, variant_id, sum(qty) AS units
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_id IN (SELECT order_id FROM payments p WHERE p.status IN ('captured', 'refunded'))
    GROUP BY ALL
),
posted AS (
    SELECT order_id, variant_id, -sum(quantity_delta) AS units
    FROM inventory_movements
    WHERE reason = 'sale'
    GROUP BY ALL
)
SELECT order_id, variant_id, coalesce(ordered.units, 0)::BIGINT AS ordered_qty,
       coalesce(posted.units, 0)::BIGINT AS posted_qty, ordered_qty - posted_qty AS difference
FROM ordered FULL JOIN posted USING (order_id, variant_id)
WHERE order_id IS NOT NULL AND variant_id IS NOT NULL AND difference <> 0
