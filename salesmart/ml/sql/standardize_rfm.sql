-- uses: rfm_features
SELECT customer_unique_id,
    coalesce((recency - avg(recency) OVER ()) / nullif(stddev_pop(recency) OVER (), 0), 0)
        AS recency_scaled,
    coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_pop(frequency) OVER (), 0), 0)
        AS frequency_scaled,
    coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev_pop(monetary) OVER (), 0), 0)
        AS monetary_scaled,
    coalesce((avg_order_value - avg(avg_order_value) OVER ())
        / nullif(stddev_pop(avg_order_value) OVER (), 0), 0) AS avg_order_value_scaled
FROM rfm_features
