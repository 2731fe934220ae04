SELECT id, name, category, price, is_active, created_at, updated_at
FROM products WHERE id IN (SELECT product_id FROM order_items)
ORDER BY id
