-- uses: addresses
SELECT * EXCLUDE (created_at, updated_at), timezone('UTC', COLUMNS('(.+_at)$')) AS '\1_utc'
FROM addresses
