-- uses: order_summary
WITH judged AS (
    SELECT order_id, max(CASE order_status WHEN 'delivered' THEN 1 ELSE 0 END) AS delivered,
        max(CAST(CAST(order_delivered_customer_date AS DATE)
            <= CAST(order_estimated_delivery_date AS DATE) AS INTEGER)) AS on_time
    FROM shop_orders SEMI JOIN order_items USING (order_id)
    GROUP BY order_id
)
SELECT count(*) AS order_count, avg(delivered) AS delivered_rate, count(on_time) AS dated_orders,
    avg(on_time) AS on_time_rate,
    avg(review_score) FILTER (WHERE review_score > 0) AS avg_review_score
FROM judged JOIN order_summary USING (order_id)
