WITH offered AS (
    SELECT category_id, product_id, unnest(['brand', 'material', 'color', 'size']) AS facet,
           try_cast(unnest([p.attributes, p.attributes, v.attributes, v.attributes]) AS JSON) AS doc
    FROM product_variants v JOIN products p USING (product_id)
)
SELECT category_id, facet, trim(lower(doc ->> ('$.' || facet)), ' ') AS facet_value,
       count(*) AS variant_count, count(DISTINCT product_id) AS product_count
FROM offered
WHERE json_type(doc, '$.' || facet) = 'VARCHAR' AND facet_value <> ''
GROUP BY ALL
