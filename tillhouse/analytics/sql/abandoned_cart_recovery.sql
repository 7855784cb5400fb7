WITH recoveries AS (
    SELECT c.cart_id, o.order_id, o.ordered_at, count(DISTINCT l.variant_id) AS shared
    FROM carts c
    JOIN cart_items i ON i.cart_id = c.cart_id
    JOIN shop_orders o ON o.user_id = c.user_id
    JOIN order_items l ON l.order_id = o.order_id AND l.variant_id = i.variant_id
    WHERE o.ordered_at > c.updated_at AND o.ordered_at <= c.updated_at + INTERVAL 168 HOURS
    GROUP BY c.cart_id, o.order_id, o.ordered_at
    QUALIFY row_number() OVER (PARTITION BY c.cart_id ORDER BY o.ordered_at, o.order_id) = 1
)
SELECT cart_id, user_id,
       (SELECT count(DISTINCT variant_id) FROM cart_items i WHERE i.cart_id = c.cart_id)
           AS cart_variants,
       order_id, ordered_at, coalesce(shared, 0) AS shared_variants
FROM carts c LEFT JOIN recoveries USING (cart_id)
WHERE status = 'abandoned' AND user_id IS NOT NULL AND updated_at IS NOT NULL
