SELECT p.id AS product_id, p.name AS product_name, p.category,
       sum(i.quantity)::BIGINT AS quantity_sold,
       sum(i.total_price)::DECIMAL(18,2) AS total_sales
FROM order_items i
JOIN order_headers o ON o.id = i.order_id
JOIN products p ON p.id = i.product_id
WHERE o.order_date >= TIMESTAMP '{day}' AND o.order_date < TIMESTAMP '{day_end}'
GROUP BY p.id, p.name, p.category
ORDER BY total_sales DESC, product_id
