-- uses: carriers
SELECT * EXCLUDE (created_at), timezone('UTC', created_at) AS created_at_utc FROM carriers
