SELECT user_id AS customer_key, is_active, timezone('UTC', created_at) AS created_at_utc,
       deleted_at IS NOT NULL AS is_deleted
FROM users
