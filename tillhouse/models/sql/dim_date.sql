SELECT DISTINCT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date,
       day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week, week(d)::INT AS week_of_year,
       month(d)::INT AS month_number, monthname(d) AS month_name,
       quarter(d)::INT AS quarter_number, year(d)::INT AS year_number
FROM (SELECT timezone('UTC', ordered_at)::DATE AS d FROM shop_orders)
WHERE d IS NOT NULL
