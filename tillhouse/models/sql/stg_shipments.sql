SELECT * EXCLUDE (carrier, shipped_at, delivered_at, created_at),
       timezone('UTC', COLUMNS('(.+_at)$')) AS '\1_utc'
FROM shipments
