SELECT o.id AS order_id, o.order_date, o.total_amount, o.is_walk_in, o.customer_id,
       c.name AS customer_name, c.phone AS customer_phone, c.address AS customer_address,
       (CASE WHEN i.id IS NULL THEN 0
             ELSE row_number() OVER (PARTITION BY o.id ORDER BY i.id) END)::INTEGER AS position,
       i.id AS line_id, i.product_id, i.deal_id, i.quantity, i.unit_price, i.total_price,
       p.name AS product_name, p.category AS product_category,
       d.name AS deal_name, d.description AS deal_description
FROM order_headers o
LEFT JOIN order_items i ON i.order_id = o.id
LEFT JOIN customers c ON c.id = o.customer_id
LEFT JOIN products p ON p.id = i.product_id
LEFT JOIN deals d ON d.id = i.deal_id
