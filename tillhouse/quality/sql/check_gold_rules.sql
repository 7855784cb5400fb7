-- uses: dim_customer, dim_date, dim_product, fct_orders, fct_order_items
SELECT table_name, kind, unnest(json_keys(counts)) AS column_name,
       unnest(counts ->> '$.*')::BIGINT AS failures
FROM (
    SELECT 'dim_customer', 'not_null', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM dim_customer) n
    UNION ALL SELECT 'dim_date', 'not_null', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(['date_key', 'full_date'])) FROM dim_date) n
    UNION ALL SELECT 'dim_product', 'not_null', to_json(n)
    FROM (
        SELECT count(*)
            - count(COLUMNS(* EXCLUDE (product_name, variant_name, category_id, category_name)))
        FROM dim_product
    ) n
    UNION ALL SELECT 'fct_orders', 'not_null', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM fct_orders) n
    UNION ALL SELECT 'fct_order_items', 'not_null', to_json(n)
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM fct_order_items) n
    UNION ALL SELECT 'dim_product', 'relationship', to_json({
        product_id: count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products)),
        category_id: count(category_id)
            FILTER (category_id NOT IN (SELECT category_id FROM categories))
    }) FROM dim_product
    UNION ALL SELECT 'fct_orders', 'relationship', to_json({
        date_key: count(date_key) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)),
        customer_key: count(customer_key)
            FILTER (customer_key NOT IN (SELECT customer_key FROM dim_customer))
    }) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', 'relationship', to_json({
        date_key: count(date_key) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)),
        customer_key: count(customer_key)
            FILTER (customer_key NOT IN (SELECT customer_key FROM dim_customer)),
        order_id: count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM fct_orders)),
        product_key: count(product_key)
            FILTER (product_key NOT IN (SELECT product_key FROM dim_product))
    }) FROM fct_order_items
) counted (table_name, kind, counts)
UNION ALL SELECT 'dim_customer', 'unique', 'customer_key', count(*)
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_key HAVING count(customer_key) > 1)
UNION ALL SELECT 'dim_date', 'unique', 'date_key', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_key HAVING count(date_key) > 1)
UNION ALL SELECT 'dim_product', 'unique', 'product_key', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_key HAVING count(product_key) > 1)
UNION ALL SELECT 'dim_product', 'unique', 'sku', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY sku HAVING count(sku) > 1)
UNION ALL SELECT 'fct_orders', 'unique', 'order_id', count(*)
    FROM (SELECT 1 FROM fct_orders GROUP BY order_id HAVING count(order_id) > 1)
UNION ALL SELECT 'fct_orders', 'unique', 'order_number', count(*)
    FROM (SELECT 1 FROM fct_orders GROUP BY order_number HAVING count(order_number) > 1)
UNION ALL SELECT 'fct_order_items', 'composite_key', '', count(*)
    FROM (
        SELECT 1 FROM fct_order_items GROUP BY order_id, product_key HAVING count(product_key) > 1
    )
