-- uses: sales_kpis, service_quality, monthly_trend, mom_growth, yoy_comparison
-- uses: revenue_by_state, top_categories, payment_mix, weekday_profile
WITH answers (dashboard, row_label, cells) AS (
    SELECT 'sales_kpis', 'all', to_json(r) FROM sales_kpis AS r
    UNION ALL SELECT 'service_quality', 'all', to_json(r) FROM service_quality AS r
    UNION ALL SELECT 'monthly_trend', printf('%04d-%02d', year, month), to_json(r)
        FROM monthly_trend AS r
    UNION ALL SELECT 'mom_growth', strftime(month_date, '%Y-%m'), to_json(r) FROM mom_growth AS r
    UNION ALL SELECT 'yoy_comparison', strftime(month_date, '%Y-%m'), to_json(r)
        FROM yoy_comparison AS r
    UNION ALL SELECT 'revenue_by_state', customer_state, to_json(r) FROM revenue_by_state AS r
    UNION ALL SELECT 'top_categories', category, to_json(r) FROM top_categories AS r
    UNION ALL SELECT 'payment_mix', payment_type, to_json(r) FROM payment_mix AS r
    UNION ALL SELECT 'weekday_profile', day_name, to_json(r) FROM weekday_profile AS r
),
named AS (SELECT *, unnest(json_keys(cells)) AS measure FROM answers)
SELECT dashboard, row_label, measure, try_cast(cells ->> measure AS DOUBLE) AS measure_value
FROM named
WHERE json_type(cells, measure) <> 'VARCHAR' AND measure NOT IN ('year', 'month')
