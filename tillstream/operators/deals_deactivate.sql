WITH v AS (
  SELECT c.*, CASE
    WHEN c.action IS NULL OR c.action NOT IN ('insert', 'update', 'deactivate') THEN 'unknown action'
    WHEN c.action IN ('update', 'deactivate') AND NOT EXISTS (SELECT 1 FROM deals d WHERE d.id = c.id) THEN 'unknown id'
    WHEN c.action IN ('insert', 'update') AND (c.name IS NULL OR c.name = '') THEN 'missing name'
    WHEN c.action IN ('insert', 'update') AND (c.price IS NULL OR c.price < 0) THEN 'bad price'
    WHEN c.action IN ('insert', 'update') AND (c.items IS NULL OR len(c.items) = 0) THEN 'no items'
    WHEN c.action IN ('insert', 'update') AND len(list_filter(c.items, lambda x: x.product_id IS NULL OR x.quantity IS NULL OR x.quantity <= 0)) > 0 THEN 'bad item'
  END AS reason
  FROM deal_changes c
), hit AS (SELECT DISTINCT id FROM v WHERE reason IS NULL AND action = 'deactivate')
SELECT d.id, d.name, d.description, d.price,
       CASE WHEN d.id IN (SELECT id FROM hit) THEN false ELSE d.is_active END AS is_active,
       d.created_at,
       CASE WHEN d.id IN (SELECT id FROM hit) THEN TIMESTAMP '{now}' ELSE d.updated_at END AS updated_at
FROM deals d
