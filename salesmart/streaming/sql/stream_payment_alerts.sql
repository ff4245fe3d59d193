-- uses: stream_bronze_payments
SELECT message_id, order_id, payment_type, payment_value,
    (payment_value - mean) / nullif(deviation, 0) AS z_score
FROM stream_bronze_payments
JOIN (
    SELECT payment_type, avg(payment_value) AS mean, stddev_samp(payment_value) AS deviation
    FROM order_payments GROUP BY payment_type
) USING (payment_type)
WHERE abs(z_score) > 3
