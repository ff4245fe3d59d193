-- The master data is as it was, so only the children whose order came too late can be revived.
-- uses: message_decisions
WITH retried AS (
    SELECT *, CASE
        WHEN missing_parent <> 'order' OR order_logged_at IS NULL THEN missing_parent
        WHEN texts['product_id'] IS NOT NULL
            AND texts['product_id'] NOT IN (SELECT product_id FROM products) THEN 'product'
        WHEN texts['seller_id'] IS NOT NULL
            AND texts['seller_id'] NOT IN (SELECT seller_id FROM sellers) THEN 'seller'
    END AS still_missing
    FROM message_decisions
    WHERE outcome IN ('stored', 'dead')
),
held AS (
    SELECT *, coalesce(
        min(arrival) FILTER (WHERE outcome = 'stored') OVER same_key,
        min(arrival) FILTER (WHERE still_missing IS NULL) OVER same_key
    ) AS holder
    FROM retried
    WINDOW same_key AS (PARTITION BY topic, order_id, child_key)
)
SELECT message_id, topic, order_id,
    CASE WHEN holder = arrival THEN 'stored' WHEN holder IS NULL THEN 'dead' ELSE 'duplicate' END
        AS outcome,
    CASE WHEN holder IS NULL THEN still_missing END AS missing_parent
FROM held
WHERE held.outcome = 'dead'
