SELECT o.id, o.customer_id, o.total_amount, o.order_date, o.is_walk_in, c.name AS customer_name
FROM order_headers o LEFT JOIN customers c ON c.id = o.customer_id
WHERE o.order_date >= TIMESTAMP '{day}' AND o.order_date < TIMESTAMP '{day_end}'
ORDER BY o.order_date DESC, o.id DESC
