SELECT DISTINCT ON (order_id) order_id, history_id, status, changed_at,
       min(changed_at) OVER (PARTITION BY order_id) AS first_changed_at
FROM order_status_history
WHERE order_id IS NOT NULL
ORDER BY order_id, changed_at DESC NULLS LAST, history_id DESC
