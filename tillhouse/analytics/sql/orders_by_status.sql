SELECT status, count(*) AS order_count FROM shop_orders GROUP BY ALL ORDER BY order_count DESC
