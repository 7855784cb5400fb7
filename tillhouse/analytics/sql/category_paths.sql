WITH RECURSIVE climbs AS (
    SELECT category_id, category_id AS top, parent_category_id AS above, 0 AS depth,
           coalesce(name, '') AS name_path
    FROM categories
    UNION ALL
    SELECT w.category_id, c.category_id, c.parent_category_id, w.depth + 1,
           coalesce(c.name, '') || ' > ' || w.name_path
    FROM climbs w JOIN categories c ON c.category_id = w.above
    WHERE w.depth < (SELECT count(*) FROM categories)
)
SELECT category_id,
       CASE WHEN above IS NULL THEN 'rooted'
            WHEN above IN (SELECT category_id FROM categories) THEN 'cyclic'
            ELSE 'orphaned' END AS tree_status,
       if(above IS NULL, top, NULL) AS root_category_id,
       if(above IS NULL, w.depth, NULL) AS depth,
       if(above IS NULL, w.name_path, NULL) AS name_path
FROM climbs w
QUALIFY w.depth = max(w.depth) OVER (PARTITION BY category_id)
