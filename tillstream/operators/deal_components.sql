SELECT di.id, di.deal_id, di.quantity, di.product_id, p.name AS product_name, p.category, p.price
FROM deal_items di JOIN products p ON p.id = di.product_id
ORDER BY di.deal_id, di.id
