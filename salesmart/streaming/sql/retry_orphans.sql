-- uses: message_decisions
SELECT message_id, topic, order_id,
    CAST(1 + ceil((epoch_us(order_logged_at) - epoch_us(logged_at)) / 2e6) AS INTEGER) AS attempts,
    logged_at + (attempts - 1) * INTERVAL 2 SECOND AS stored_at
FROM message_decisions
WHERE outcome = 'stored' AND order_logged_at > logged_at
