-- uses: fact_order_items, calendar
SELECT replace(key_name, '_date_key', '') AS date_role, date_key, count(*) AS line_count,
    sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS revenue,
    full_date, year, quarter, month_name, week_of_year, day_of_week, is_weekend
FROM (UNPIVOT fact_order_items ON COLUMNS('.*_date_key') INTO NAME key_name VALUE date_key)
LEFT JOIN calendar USING (date_key)
GROUP BY ALL
