-- uses: dated_orders, period_kinds
SELECT period_kind, date_trunc(period_kind, order_date)::DATE AS period_start, currency,
       sum(refunded_amount) AS refunded_amount,
       sum(refunded_payment_count)::BIGINT AS refunded_payments,
       count(*) FILTER (refunded_payment_count > 0) AS refunded_orders
FROM dated_orders, period_kinds
GROUP BY ALL
