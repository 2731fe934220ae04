SELECT CAST(order_date AS DATE) AS day, hour(order_date)::INTEGER AS hour,
       count(*)::BIGINT AS order_count, sum(total_amount)::DECIMAL(18,2) AS sales
FROM order_headers WHERE order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
