SELECT search_text, product_id, name
FROM products,
     (VALUES ('prod'), ('water ste'), ('caf')) searches (search_text),
     unnest(string_split(search_text, ' ')) typed (beginning)
GROUP BY ALL
HAVING bool_and(
    regexp_matches(lower(concat(' ', name, ' ', description)), '[^\p{L}\p{N}]' || beginning)
)
