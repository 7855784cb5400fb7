WITH captures AS (
    SELECT p.amount, p.currency AS paid_in, o.currency AS ordered_in
    FROM payments p LEFT JOIN shop_orders o USING (order_id)
    WHERE p.status = 'captured'
)
SELECT currency,
       coalesce(sum(amount) FILTER (ordered_in = currency), 0) AS gold_revenue,
       coalesce(sum(amount) FILTER (paid_in = currency), 0) AS captured_amount,
       gold_revenue - captured_amount AS difference
FROM (SELECT *, unnest(list_distinct([paid_in, ordered_in])) AS currency FROM captures)
GROUP BY currency
HAVING difference <> 0
