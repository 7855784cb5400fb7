-- uses: inventory
SELECT * EXCLUDE (updated_at), timezone('UTC', updated_at) AS updated_at_utc FROM inventory
