WITH v AS (
  SELECT c.*, CASE
    WHEN c.action IS NULL OR c.action NOT IN ('insert', 'update', 'deactivate') THEN 'unknown action'
    WHEN c.action IN ('update', 'deactivate') AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.id) THEN 'unknown id'
    WHEN c.action IN ('insert', 'update') AND (c.name IS NULL OR c.name = '') THEN 'missing name'
    WHEN c.action IN ('insert', 'update') AND (c.category IS NULL OR c.category = '') THEN 'missing category'
    WHEN c.action IN ('insert', 'update') AND (c.price IS NULL OR c.price < 0) THEN 'bad price'
  END AS reason
  FROM product_changes c
), hit AS (SELECT DISTINCT id FROM v WHERE reason IS NULL AND action = 'deactivate')
SELECT p.id, p.name, p.category, p.price,
       CASE WHEN p.id IN (SELECT id FROM hit) THEN false ELSE p.is_active END AS is_active,
       p.created_at,
       CASE WHEN p.id IN (SELECT id FROM hit) THEN TIMESTAMP '{now}' ELSE p.updated_at END AS updated_at
FROM products p
