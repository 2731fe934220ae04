SELECT order_id, min(id) AS first_line_id, count(*)::BIGINT AS copies,
       (total_price * (count(*) - 1))::DECIMAL(18,2) AS extra_amount
FROM order_items
GROUP BY order_id, product_id, deal_id, quantity, unit_price, total_price
HAVING count(*) >= 2
ORDER BY order_id, first_line_id
