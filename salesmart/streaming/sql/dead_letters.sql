-- uses: message_decisions
SELECT message_id, topic, order_id, missing_parent, 10 AS attempts,
    logged_at + INTERVAL 18 SECOND AS given_up_at, payload
FROM message_decisions
WHERE outcome = 'dead'
