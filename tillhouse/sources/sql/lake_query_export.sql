SELECT unnest(['csv', 'json', 'parquet']) AS file_format, ship_country_code, ship_city, currency,
       count(*) AS order_count, coalesce(sum(grand_total), 0)::DECIMAL(38, 2) AS grand_total
FROM shop_orders
GROUP BY ship_country_code, ship_city, currency
