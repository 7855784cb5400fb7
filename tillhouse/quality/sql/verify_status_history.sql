WITH last_changes AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_status_history
    ORDER BY order_id, changed_at DESC NULLS LAST, history_id DESC
)
SELECT order_id, if(history_id IS NULL, 'no_history', 'status_differs') AS problem,
       o.status AS order_status, h.status AS history_status, changed_at
FROM shop_orders o LEFT JOIN last_changes h USING (order_id)
WHERE history_id IS NULL OR o.status IS DISTINCT FROM h.status
