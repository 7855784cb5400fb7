-- uses: sold_lines
WITH RECURSIVE subtrees AS (
    SELECT category_id AS top, category_id FROM categories
    UNION
    SELECT s.top, c.category_id
    FROM subtrees s JOIN categories c ON c.parent_category_id = s.category_id
)
SELECT top AS category_id, s.currency,
       coalesce(sum(line_total) FILTER (p.category_id = top), 0) AS own_revenue,
       coalesce(sum(line_total), 0) AS subtree_revenue,
       coalesce(sum(qty), 0)::BIGINT AS subtree_units
FROM sold_lines s
JOIN product_variants USING (variant_id)
JOIN products p USING (product_id)
JOIN subtrees USING (category_id)
GROUP BY top, s.currency
