-- uses: inventory
SELECT variant_id, coalesce(sum(quantity_delta), 0)::BIGINT AS stock_level,
       count(*) AS movement_count, max(created_at) AS last_moved_at,
       stock_level - coalesce(quantity_reserved, 0) AS available_quantity,
       available_quantity <= 0 AS is_sold_out
FROM inventory_movements LEFT JOIN inventory USING (variant_id)
WHERE variant_id IS NOT NULL
GROUP BY variant_id, quantity_reserved
