SELECT row_number() OVER (ORDER BY revenue DESC, name NULLS LAST)::INT AS revenue_rank, *
FROM (
    SELECT p.name, coalesce(sum(line_total), 0) AS revenue
    FROM order_items JOIN product_variants USING (variant_id) JOIN products p USING (product_id)
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
