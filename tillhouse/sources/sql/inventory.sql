SELECT variant_id, unnest(v.inventory) FROM product_variants v WHERE v.inventory IS NOT NULL
