SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered_orders
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY hour_start
