-- uses: dated_orders, period_kinds
WITH totals AS (
    SELECT period_kind, date_trunc(period_kind, order_date)::DATE AS period_start, currency,
           sum(recognized_revenue) AS revenue, count(*) FILTER (recognized_revenue > 0) AS paid
    FROM dated_orders, period_kinds
    GROUP BY ALL
)
-- Cutting off after the third decimal and then rounding gives the exactly rounded quotient.
SELECT period_kind, period_start, currency, revenue AS recognized_revenue, paid AS paid_orders,
       round(((revenue * 1000)::HUGEINT // nullif(paid, 0))::DECIMAL(30, 0) * 0.001, 2)
           ::DECIMAL(38, 2) AS average_ticket
FROM totals
