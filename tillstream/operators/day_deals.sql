SELECT d.id AS deal_id, d.name AS deal_name,
       sum(i.quantity)::BIGINT AS quantity_sold,
       sum(i.total_price)::DECIMAL(18,2) AS total_sales
FROM order_items i
JOIN order_headers o ON o.id = i.order_id
JOIN deals d ON d.id = i.deal_id
WHERE o.order_date >= TIMESTAMP '{day}' AND o.order_date < TIMESTAMP '{day_end}'
GROUP BY d.id, d.name
ORDER BY total_sales DESC, deal_id
