-- uses: sold_lines, dim_product
WITH sales AS (
    SELECT s.*, year(order_date)::INT AS year_number, quarter(order_date)::INT AS quarter_number,
           category_id, category_name
    FROM sold_lines s LEFT JOIN dim_product USING (product_key)
)
SELECT (3 - bit_count(grouping(year_number, quarter_number, category_id)))::INT AS rollup_level,
       currency, year_number, quarter_number, category_id, category_name,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(qty), 0)::BIGINT AS units_sold,
       coalesce(sum(line_total), 0) AS merchandise_revenue
FROM sales
GROUP BY currency, ROLLUP (year_number, quarter_number, (category_id, category_name))
