SELECT *, coalesce(strftime(timezone('UTC', created_at), '%Y-%m-%d'), 'unknown') AS dt
FROM inventory_movements
