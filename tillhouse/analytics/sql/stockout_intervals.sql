WITH balances AS (
    SELECT DISTINCT variant_id, created_at,
           sum(coalesce(quantity_delta, 0)) OVER (PARTITION BY variant_id ORDER BY created_at)
               AS balance
    FROM inventory_movements
    WHERE variant_id IS NOT NULL AND created_at IS NOT NULL
),
short AS (
    SELECT *, min(if(balance > 0, created_at, NULL)) OVER (
               PARTITION BY variant_id ORDER BY created_at DESC
           ) AS ended_at
    FROM balances
    QUALIFY balance <= 0
)
SELECT variant_id, min(created_at) AS started_at, ended_at, min(balance)::BIGINT AS lowest_balance
FROM short
GROUP BY variant_id, ended_at
