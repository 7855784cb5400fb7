WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT node,
           string_agg(word, ' ') OVER (PARTITION BY node ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT node, len(words) AS n_words,
                 unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.node AS a, other.node AS b
    FROM sized AS one
    JOIN sized AS other ON one.shingle = other.shingle AND one.node <> other.node
    GROUP BY one.node, other.node, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable(node, other) AS (
    SELECT node, node FROM texts
    UNION
    SELECT node, b FROM reachable JOIN links ON a = other
),
components AS (
    SELECT reachable.node, min(doc_id) AS component_id
    FROM reachable JOIN texts ON texts.node = other
    GROUP BY reachable.node
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.node = texts.node) AS n_shingles,
       component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN components USING (node)
