-- uses: check_constraints, message_decisions
SELECT message_id, topic, coalesce(outcome, 'invalid') AS outcome
FROM check_constraints LEFT JOIN message_decisions USING (message_id, topic)
