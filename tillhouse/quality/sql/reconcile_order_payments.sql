WITH charges AS (
    SELECT order_id, o.currency, grand_total,
           coalesce(sum(amount) FILTER (p.status = 'captured'), 0) AS recognized_revenue,
           coalesce(sum(amount) FILTER (p.status = 'refunded'), 0) AS refunded_amount
    FROM shop_orders o JOIN payments p USING (order_id)
    GROUP BY ALL
    HAVING bool_or(p.status = 'captured')
)
SELECT order_id, currency,
       if(recognized_revenue > grand_total, 'overcharged', 'undercharged') AS problem,
       grand_total, recognized_revenue, refunded_amount,
       recognized_revenue - grand_total AS difference
FROM charges
WHERE recognized_revenue <> grand_total
