-- uses: monthly_revenue
WITH lagged AS (
    SELECT *, CAST(row_number() OVER in_time - 1 AS INTEGER) AS time_idx,
        CAST(month(month_date) AS INTEGER) AS month_num, lag(revenue, 1) OVER in_time AS lag_1,
        lag(revenue, 2) OVER in_time AS lag_2, lag(revenue, 3) OVER in_time AS lag_3
    FROM (SELECT month_date, month_label, sum(revenue) AS revenue FROM monthly_revenue GROUP BY ALL)
    WINDOW in_time AS (ORDER BY month_date)
)
SELECT *,
    CASE WHEN time_idx - 3 < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
FROM lagged
WHERE time_idx >= 3
