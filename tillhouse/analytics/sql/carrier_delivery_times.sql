SELECT carrier_id, ship_country_code,
       count(*) AS shipped_parcels, count(transit) AS delivered_parcels,
       list_sort(list(transit))[(count(transit) + 1) // 2] AS median_seconds,
       list_sort(list(transit))[(9 * count(transit) + 9) // 10] AS p90_seconds,
       avg(transit) AS mean_seconds, avg((transit > 604800)::INT) AS overdue_share
FROM (
    SELECT carrier_id, ship_country_code,
           CASE WHEN delivered_at >= shipped_at
                THEN (epoch_us(delivered_at) - epoch_us(shipped_at)) // 1000000 END AS transit
    FROM shipments LEFT JOIN shop_orders USING (order_id)
    WHERE shipped_at IS NOT NULL
)
GROUP BY carrier_id, ship_country_code
