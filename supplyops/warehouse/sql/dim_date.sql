SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::SMALLINT AS year,
    quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month, monthname(d) AS month_name,
    weekofyear(d)::SMALLINT AS week_of_year, day(d)::SMALLINT AS day_of_month, dayofweek(d)::SMALLINT AS day_of_week,
    dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM generate_series(DATE '2006-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (d)
