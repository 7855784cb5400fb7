WITH spans AS (
    SELECT status, timezone('UTC', changed_at)::DATE AS since,
           lead(since) OVER (PARTITION BY order_id ORDER BY changed_at, history_id) AS until
    FROM order_status_history
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS d FROM spans
),
grid AS (SELECT d, unnest(['pending', 'paid', 'processing', 'shipped']) AS status FROM calendar)
SELECT d AS backlog_date, g.status, count(since) AS open_orders
FROM grid g
LEFT JOIN spans s ON s.status = g.status AND since <= d AND d < coalesce(until, 'infinity')
GROUP BY ALL
