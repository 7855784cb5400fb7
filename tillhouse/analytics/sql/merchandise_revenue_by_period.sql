-- uses: sold_lines, period_kinds
SELECT period_kind, date_trunc(period_kind, order_date)::DATE AS period_start, currency,
       sum(line_total) AS merchandise_revenue
FROM sold_lines, period_kinds
GROUP BY ALL
