-- uses: fct_order_items
SELECT *, product_key AS variant_id, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS order_date
FROM fct_order_items
WHERE has_captured_payment
