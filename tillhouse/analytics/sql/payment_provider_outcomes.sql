SELECT provider, date_trunc('month', timezone('UTC', created_at))::DATE AS payment_month,
       count(*) AS payment_count,
       count(*) FILTER (status = 'captured') AS captured_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(*) FILTER (status = 'refunded') AS refunded_count,
       count(*) FILTER (status = 'failed' AND has_later_capture) AS recovered_count,
       failed_count / payment_count AS failure_rate
FROM (
    SELECT DISTINCT *, EXISTS (
        FROM payments c
        WHERE c.order_id = p.order_id AND c.status = 'captured' AND c.created_at > p.created_at
    ) AS has_later_capture
    FROM payments p
    WHERE created_at IS NOT NULL
)
GROUP BY provider, payment_month
