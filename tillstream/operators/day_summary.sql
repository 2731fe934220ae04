SELECT count(*)::BIGINT AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS total_sales
FROM order_headers
WHERE order_date >= TIMESTAMP '{day}' AND order_date < TIMESTAMP '{day_end}'
