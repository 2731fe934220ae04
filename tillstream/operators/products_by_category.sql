SELECT id, name, category, price, is_active, created_at, updated_at
FROM products WHERE is_active AND category = '{category}'
ORDER BY name, id
