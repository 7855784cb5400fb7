-- uses: sold_lines
SELECT currency,
       row_number() OVER (PARTITION BY currency ORDER BY revenue DESC, name NULLS LAST)::INT
           AS revenue_rank,
       name, revenue
FROM (
    SELECT s.currency, p.name, coalesce(sum(line_total), 0) AS revenue
    FROM sold_lines s JOIN product_variants USING (variant_id) JOIN products p USING (product_id)
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
