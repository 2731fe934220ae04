SELECT p.id AS product_id,
       CASE WHEN p.id IS NULL THEN 'Unknown Product' ELSE any_value(p.name) END AS product_name,
       coalesce(any_value(p.category), 'Uncategorized') AS category,
       sum(i.quantity)::BIGINT AS quantity_sold,
       sum(i.total_price)::DECIMAL(18,2) AS total_sales
FROM order_items i
JOIN order_headers o ON o.id = i.order_id
LEFT JOIN products p ON p.id = i.product_id
WHERE i.product_id IS NOT NULL
  AND o.order_date >= TIMESTAMP '{a}' AND o.order_date < TIMESTAMP '{b_end}'
GROUP BY p.id
ORDER BY total_sales DESC, product_id NULLS FIRST
