WITH wanted AS (
    SELECT order_id, variant_id, ordered_at, coalesce(sum(qty), 0)::BIGINT AS ordered_qty
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE variant_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
),
balances AS (
    SELECT variant_id, created_at,
           sum(quantity_delta) OVER (PARTITION BY variant_id ORDER BY created_at) AS balance
    FROM inventory_movements
    WHERE created_at IS NOT NULL
)
SELECT w.*, coalesce(balance, 0)::BIGINT AS stock_before, ordered_qty > stock_before AS is_oversold
FROM wanted w ASOF LEFT JOIN balances b ON b.variant_id = w.variant_id AND b.created_at < ordered_at
