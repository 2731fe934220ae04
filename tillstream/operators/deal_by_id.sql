WITH c AS (
  SELECT di.deal_id, di.id AS item_id, di.product_id, p.name AS product_name, di.quantity
  FROM deal_items di JOIN products p ON p.id = di.product_id
)
SELECT d.id AS deal_id, d.name, d.description, d.price, d.is_active,
       (CASE WHEN c.item_id IS NULL THEN 0
             ELSE row_number() OVER (PARTITION BY d.id ORDER BY c.item_id) END)::INTEGER AS position,
       c.item_id, c.product_id, c.product_name, c.quantity
FROM deals d LEFT JOIN c ON c.deal_id = d.id
WHERE d.id IN (SELECT deal_id FROM order_items)
