-- uses: state_days
SELECT customer_state, count(*) AS day_count, min(date) AS first_date, max(date) AS last_date,
    avg(revenue) AS mean_revenue, stddev_samp(revenue) AS stddev_revenue
FROM state_days
GROUP BY customer_state
