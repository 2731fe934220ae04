SELECT d.id AS deal_id,
       CASE WHEN d.id IS NULL THEN 'Unknown Deal' ELSE any_value(d.name) END AS deal_name,
       sum(i.quantity)::BIGINT AS quantity_sold,
       sum(i.total_price)::DECIMAL(18,2) AS total_sales
FROM order_items i
JOIN order_headers o ON o.id = i.order_id
LEFT JOIN deals d ON d.id = i.deal_id
WHERE i.deal_id IS NOT NULL
  AND o.order_date >= TIMESTAMP '{a}' AND o.order_date < TIMESTAMP '{b_end}'
GROUP BY d.id
ORDER BY total_sales DESC, deal_id NULLS FIRST
