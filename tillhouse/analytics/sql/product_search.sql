SELECT search_text, product_id, name
FROM products, (VALUES ('product'), ('waterproof steel'), ('café')) searches (search_text)
WHERE list_has_all(
    [lower(w) FOR w IN regexp_extract_all(concat(name, ' ', description), '[\p{L}\p{N}]+')],
    string_split(search_text, ' ')
)
