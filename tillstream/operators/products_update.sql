WITH v AS (
  SELECT c.*, CASE
    WHEN c.action IS NULL OR c.action NOT IN ('insert', 'update', 'deactivate') THEN 'unknown action'
    WHEN c.action IN ('update', 'deactivate') AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.id) THEN 'unknown id'
    WHEN c.action IN ('insert', 'update') AND (c.name IS NULL OR c.name = '') THEN 'missing name'
    WHEN c.action IN ('insert', 'update') AND (c.category IS NULL OR c.category = '') THEN 'missing category'
    WHEN c.action IN ('insert', 'update') AND (c.price IS NULL OR c.price < 0) THEN 'bad price'
  END AS reason
  FROM product_changes c
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                 FROM v WHERE reason IS NULL AND action = 'update') WHERE rn = 1
)
SELECT p.id,
       CASE WHEN w.id IS NULL THEN p.name ELSE w.name END AS name,
       CASE WHEN w.id IS NULL THEN p.category ELSE w.category END AS category,
       CASE WHEN w.id IS NULL THEN p.price ELSE w.price END AS price,
       p.is_active, p.created_at,
       CASE WHEN w.id IS NULL THEN p.updated_at ELSE TIMESTAMP '{now}' END AS updated_at
FROM products p LEFT JOIN w ON w.id = p.id
