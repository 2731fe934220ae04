SELECT DISTINCT category FROM products WHERE is_active AND category IS NOT NULL ORDER BY category
