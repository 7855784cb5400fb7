WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holding
    FROM order_items JOIN shop_orders USING (order_id) JOIN product_variants USING (variant_id)
    WHERE product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.holding AS orders_a, b.holding AS orders_b,
       count(*) / a.holding AS confidence_a_to_b, count(*) / b.holding AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holding * b.holding) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 3
