-- uses: revenue_metrics_by_period, refunded_amount_by_period, sold_lines
WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS period_start, currency,
           sum(qty) AS units, sum(line_total) AS amount
    FROM sold_lines
    GROUP BY ALL
)
SELECT revenue.period_start AS month_start, revenue.currency,
       recognized_revenue, paid_orders, average_ticket, refunded_amount,
       coalesce(units, 0)::BIGINT AS units_sold, coalesce(amount, 0) AS merchandise_revenue
FROM revenue_metrics_by_period AS revenue
JOIN refunded_amount_by_period AS refunds
    ON refunds.period_kind = revenue.period_kind
    AND refunds.period_start IS NOT DISTINCT FROM revenue.period_start
    AND refunds.currency IS NOT DISTINCT FROM revenue.currency
LEFT JOIN sold
    ON sold.period_start IS NOT DISTINCT FROM revenue.period_start
    AND sold.currency IS NOT DISTINCT FROM revenue.currency
WHERE revenue.period_kind = 'month'
