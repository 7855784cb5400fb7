WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER in_time + INTERVAL 30 MINUTES AS after_pause
    FROM cart_items
    WHERE created_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY cart_id ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cart_id ORDER BY created_at) AS n
    FROM gaps
)
SELECT cart_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS units
FROM numbered
GROUP BY cart_id, n
