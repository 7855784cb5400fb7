WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_number, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
),
words AS (
    SELECT text_number, is_item, id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
widths AS (SELECT DISTINCT least(n_words, 10) AS width FROM words WHERE is_item),
phrases AS (
    SELECT text_number, is_item, id, n_words, place, width,
           array_to_string(following_words[1:width], ' ') AS phrase
    FROM (SELECT *, list(word) OVER (PARTITION BY text_number ORDER BY place
                                     ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following_words
          FROM words)
    JOIN widths ON len(following_words) >= width
),
hit_words AS (
    SELECT document.text_number, coalesce(item.id::VARCHAR, '') AS item_id,
           unnest(range(document.place, document.place + document.width)) AS place
    FROM phrases AS document
    JOIN phrases AS item USING (phrase)
    WHERE NOT document.is_item AND item.is_item AND item.width = least(item.n_words, 10)
),
hits AS (
    SELECT text_number, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hit_words
    GROUP BY text_number
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (text_number)
WHERE NOT is_item
