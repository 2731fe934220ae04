WITH top AS (
  SELECT * FROM order_headers ORDER BY order_date DESC NULLS LAST, id DESC LIMIT {k_recent}
)
SELECT o.id, o.customer_id, o.total_amount, o.order_date, o.is_walk_in, c.name AS customer_name
FROM top o LEFT JOIN customers c ON c.id = o.customer_id
ORDER BY o.order_date DESC NULLS LAST, o.id DESC
