-- uses: dated_orders
WITH customers AS (
    SELECT customer_key, currency,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(*) AS paid_orders, sum(recognized_revenue) AS lifetime_revenue,
           count(*) OVER (PARTITION BY currency) AS n
    FROM dated_orders
    WHERE recognized_revenue > 0
      AND customer_key IS NOT NULL AND currency IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key, currency
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (peers ORDER BY last_order_date) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY paid_orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY lifetime_revenue) - 1) // n)::INT AS value_score
FROM customers
WINDOW peers AS (PARTITION BY currency)
