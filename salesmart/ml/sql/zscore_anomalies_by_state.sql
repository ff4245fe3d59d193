-- uses: state_days
SELECT *,
    coalesce((revenue - avg(revenue) OVER series) / nullif(stddev_samp(revenue) OVER series, 0), 0)
        AS z_score,
    CAST(z_score < -2.5 AS INTEGER) AS is_anomaly
FROM state_days
WINDOW series AS (PARTITION BY customer_state)
