SELECT timezone('UTC', created_at)::DATE AS payment_date, currency,
       coalesce(sum(amount) FILTER (status = 'captured'), 0) AS captured_amount,
       coalesce(sum(amount) FILTER (status = 'refunded'), 0) AS refunded_amount,
       count(*) FILTER (status = 'captured') AS captured_count,
       count(*) FILTER (status = 'refunded') AS refunded_count
FROM (SELECT DISTINCT * FROM payments)
WHERE created_at IS NOT NULL AND status IN ('captured', 'refunded')
GROUP BY ALL
