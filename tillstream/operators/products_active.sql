SELECT id, name, category, price, is_active, created_at, updated_at
FROM products WHERE is_active
ORDER BY category NULLS FIRST, name, id
