SELECT CAST(o.order_date AS DATE) AS day, p.id AS product_id, p.name AS product_name, p.category,
       sum(i.quantity)::BIGINT AS quantity_sold, sum(i.total_price)::DECIMAL(18,2) AS total_sales
FROM order_items i
JOIN order_headers o ON o.id = i.order_id
JOIN products p ON p.id = i.product_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY day, total_sales DESC, product_id
