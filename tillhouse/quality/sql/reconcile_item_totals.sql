SELECT order_id, count(*) AS line_count, sum(line_total) AS line_sum,
       any_value(subtotal::DECIMAL(38, 2) - discount_total) AS expected_sum,
       line_sum - expected_sum AS difference
FROM shop_orders JOIN order_items USING (order_id)
GROUP BY order_id
HAVING 100 * abs(difference) > line_count
