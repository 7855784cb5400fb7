-- uses: fct_orders
SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS order_date FROM fct_orders
