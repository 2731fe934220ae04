SELECT date_trunc('month', o.order_date)::DATE AS month,
       coalesce(nullif(lower(trim(p.category, E' \t')), ''), 'uncategorized') AS category_key,
       sum(i.quantity)::BIGINT AS quantity_sold,
       sum(i.total_price)::DECIMAL(18,2) AS total_sales,
       count(DISTINCT i.product_id)::BIGINT AS products
FROM order_items i
JOIN order_headers o ON o.id = i.order_id
LEFT JOIN products p ON p.id = i.product_id
WHERE i.product_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
