SELECT movement_id, variant_id, created_at, quantity_delta,
       sum(coalesce(quantity_delta, 0)) OVER (
           PARTITION BY variant_id ORDER BY created_at NULLS FIRST, movement_id
       )::BIGINT AS balance
FROM inventory_movements
WHERE variant_id IS NOT NULL
