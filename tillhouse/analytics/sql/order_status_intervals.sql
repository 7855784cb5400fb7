WITH starts AS (
    SELECT order_id, status, changed_at, history_id
    FROM order_status_history
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, history_id)
)
SELECT order_id, (row_number() OVER in_time)::INT AS version_number, status,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, history_id)
