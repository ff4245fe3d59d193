SELECT order_id, total AS payment_value_total,
    (total - avg(total) OVER ()) / nullif(stddev_samp(total) OVER (), 0) AS z_score
FROM (SELECT order_id, sum(coalesce(payment_value, 0)) AS total FROM order_payments GROUP BY 1)
QUALIFY abs(z_score) > 3
