SELECT CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
            WHEN variant_id IS NULL THEN 'missing_variant'
            WHEN variant_id NOT IN (SELECT variant_id FROM product_variants) THEN 'unknown_variant'
            WHEN qty < 1 OR least(unit_price, line_total) < 0 OR discount NOT BETWEEN 0 AND 1
                THEN 'out_of_range'
            ELSE 'accepted' END AS outcome,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(qty), 0)::BIGINT AS units
FROM order_items
GROUP BY outcome
