SELECT o.id, o.customer_id, o.total_amount, o.order_date, o.is_walk_in, c.name AS customer_name
FROM order_headers o LEFT JOIN customers c ON c.id = o.customer_id
WHERE o.order_date >= CAST(CAST(TIMESTAMP '{as_of}' + INTERVAL 5 HOUR AS DATE) AS TIMESTAMP)
  AND o.order_date < CAST(CAST(TIMESTAMP '{as_of}' + INTERVAL 5 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY
ORDER BY o.order_date DESC, o.id DESC
