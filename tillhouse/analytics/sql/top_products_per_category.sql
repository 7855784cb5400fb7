-- uses: sold_lines
SELECT currency, category_id,
       row_number() OVER (
           PARTITION BY currency, category_id ORDER BY merchandise_revenue DESC, product_id
       )::INT AS revenue_rank,
       product_id, product_name, merchandise_revenue, units_sold
FROM (
    SELECT s.currency, category_id, product_id, p.name AS product_name,
           coalesce(sum(line_total), 0) AS merchandise_revenue,
           coalesce(sum(qty), 0)::BIGINT AS units_sold
    FROM sold_lines s JOIN product_variants USING (variant_id) JOIN products p USING (product_id)
    GROUP BY ALL
)
QUALIFY revenue_rank <= 3
