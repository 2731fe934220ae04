SELECT o.id, o.order_date, o.total_amount, coalesce(c.name, 'Walk-in') AS customer_name
FROM order_headers o LEFT JOIN customers c ON c.id = o.customer_id
WHERE o.order_date >= TIMESTAMP '{a}' AND o.order_date < TIMESTAMP '{b_end}'
ORDER BY o.order_date DESC, o.id DESC
