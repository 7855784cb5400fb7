-- uses: dated_orders
WITH calendar AS (
    SELECT currency,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d
    FROM dated_orders
    WHERE currency IS NOT NULL
    GROUP BY currency
)
SELECT c.currency, d AS order_date,
       coalesce(sum(o.recognized_revenue) FILTER (o.order_date = d), 0) AS recognized_revenue,
       coalesce(sum(o.recognized_revenue) FILTER (o.order_date > d - 7), 0) AS revenue_7d,
       coalesce(sum(o.recognized_revenue) FILTER (o.order_date > d - 28), 0) AS revenue_28d,
       coalesce(sum(o.recognized_revenue) FILTER (o.order_date >= date_trunc('month', d)), 0)
           AS revenue_month_to_date
FROM calendar c
LEFT JOIN dated_orders o ON o.currency = c.currency AND o.order_date BETWEEN d - 31 AND d
GROUP BY c.currency, d
