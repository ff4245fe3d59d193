-- uses: daily_revenue
SELECT date, revenue,
    coalesce((revenue - avg(revenue) OVER ()) / nullif(stddev_samp(revenue) OVER (), 0), 0)
        AS z_score,
    CAST(z_score < -2.5 AS INTEGER) AS is_anomaly
FROM daily_revenue
