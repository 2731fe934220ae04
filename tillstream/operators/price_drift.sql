SELECT date_trunc('month', o.order_date)::DATE AS month, p.id AS product_id, p.name AS product_name,
       p.price AS menu_price, count(*)::BIGINT AS lines, sum(i.total_price)::DECIMAL(18,2) AS charged,
       sum(p.price * i.quantity)::DECIMAL(18,2) AS at_menu_price,
       (sum(i.total_price) - sum(p.price * i.quantity))::DECIMAL(18,2) AS difference
FROM order_items i JOIN order_headers o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
WHERE i.unit_price <> p.price
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
