-- uses: order_lines, order_summary
WITH per_order AS (
    SELECT seller_id, order_id, count(*) AS lines, sum(gross) AS gross
    FROM order_lines WHERE seller_id IS NOT NULL GROUP BY ALL
),
per_seller AS (
    SELECT seller_id, coalesce(state, 'Unknown') AS seller_state,
        CAST(sum(lines) AS BIGINT) AS line_count, count(*) AS order_count, sum(gross) AS revenue,
        avg(review_score) FILTER (WHERE review_score > 0) AS avg_review_score
    FROM per_order
    JOIN order_summary USING (order_id)
    LEFT JOIN (SELECT seller_id, min(seller_state) AS state FROM sellers GROUP BY 1)
        USING (seller_id)
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY seller_state ORDER BY round(revenue, 2) DESC, seller_id
) AS INTEGER) AS state_rank
FROM per_seller
