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
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                 FROM v WHERE reason IS NULL AND action = 'update') WHERE rn = 1
), kept AS (
  SELECT deal_id, 0 AS grp, id AS k, 0 AS pos, product_id, quantity FROM deal_items
  WHERE deal_id NOT IN (SELECT id FROM w)
), added AS (
  SELECT id AS deal_id, 1 AS grp, seq AS k, unnest(range(1, len(items) + 1)) AS pos, unnest(items) AS item
  FROM w
), allrows AS (
  SELECT deal_id, grp, k, pos, product_id, quantity FROM kept
  UNION ALL SELECT deal_id, grp, k, pos, item.product_id, item.quantity FROM added
)
SELECT deal_id, (row_number() OVER (PARTITION BY deal_id ORDER BY grp, k, pos))::INTEGER AS position,
       product_id, quantity
FROM allrows ORDER BY deal_id, position
