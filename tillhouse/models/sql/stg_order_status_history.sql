SELECT * EXCLUDE (changed_at), timezone('UTC', changed_at) AS changed_at_utc
FROM order_status_history
