-- uses: sold_lines, period_kinds
SELECT period_kind, date_trunc(period_kind, order_date)::DATE AS period_start,
       sum(qty)::BIGINT AS units_sold
FROM sold_lines, period_kinds
GROUP BY ALL
