-- uses: fact_order_items
SELECT payment_type, count(*) AS order_count, sum(paid) AS payment_value,
    count(*) / sum(count(*)) OVER () AS order_share,
    sum(paid) / nullif(sum(sum(paid)) OVER (), 0) AS value_share
FROM (
    SELECT min(payment_type_main) AS payment_type, min(payment_value_total) AS paid
    FROM fact_order_items GROUP BY order_id
)
GROUP BY payment_type
