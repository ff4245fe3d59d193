WITH paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS total,
        max(payment_installments) AS installments
    FROM order_payments GROUP BY order_id
),
reviewed AS (
    SELECT order_id, count(*) AS reviews, avg(review_score) AS score
    FROM order_reviews GROUP BY order_id
)
SELECT order_id, coalesce(payments, 0) AS payment_count, coalesce(total, 0) AS payment_value_total,
    coalesce(installments, 1) AS payment_installments_max, coalesce(reviews, 0) AS review_count,
    score AS mean_review_score, CAST(coalesce(round_even(score, 0), 0) AS INTEGER) AS review_score
FROM (SELECT DISTINCT order_id FROM shop_orders)
LEFT JOIN paid USING (order_id)
LEFT JOIN reviewed USING (order_id)
