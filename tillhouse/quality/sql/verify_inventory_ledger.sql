-- uses: inventory
SELECT variant_id, quantity_on_hand, coalesce(sum(quantity_delta), 0)::BIGINT AS ledger_quantity,
       quantity_on_hand - ledger_quantity AS difference
FROM inventory LEFT JOIN inventory_movements USING (variant_id)
GROUP BY variant_id, quantity_on_hand
HAVING difference <> 0
