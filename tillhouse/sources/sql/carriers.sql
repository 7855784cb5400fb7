SELECT DISTINCT carrier_id, carrier.* FROM shipments WHERE carrier IS NOT NULL
