SELECT strftime(order_date, '%H') || ':00' AS hour,
       count(*)::BIGINT AS order_count,
       sum(total_amount)::DECIMAL(18,2) AS sales
FROM order_headers
WHERE order_date >= TIMESTAMP '{day}' AND order_date < TIMESTAMP '{day_end}'
GROUP BY 1
ORDER BY 1
