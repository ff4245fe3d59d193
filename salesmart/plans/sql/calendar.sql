-- The ten-year calendar.
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
    CAST(year(full_date) AS INTEGER) AS year,
    CAST(quarter(full_date) AS INTEGER) AS quarter,
    CAST(month(full_date) AS INTEGER) AS month,
    monthname(full_date) AS month_name,
    CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
    CAST(day(full_date) AS INTEGER) AS day_of_month,
    CAST(isodow(full_date) AS INTEGER) AS day_of_week,
    dayname(full_date) AS day_name,
    CAST(isodow(full_date) >= 6 AS INTEGER) AS is_weekend
FROM (SELECT DATE '2016-01-01' + CAST(n AS INTEGER) AS full_date FROM range(3650) AS days(n))
