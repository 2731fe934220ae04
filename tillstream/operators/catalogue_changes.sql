WITH pv AS (
  SELECT c.*, CASE
    WHEN c.action IS NULL OR c.action NOT IN ('insert', 'update', 'deactivate') THEN 'unknown action'
    WHEN c.action IN ('update', 'deactivate') AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.id) THEN 'unknown id'
    WHEN c.action IN ('insert', 'update') AND (c.name IS NULL OR c.name = '') THEN 'missing name'
    WHEN c.action IN ('insert', 'update') AND (c.category IS NULL OR c.category = '') THEN 'missing category'
    WHEN c.action IN ('insert', 'update') AND (c.price IS NULL OR c.price < 0) THEN 'bad price'
  END AS reason
  FROM product_changes c
), dv AS (
  SELECT c.*, CASE
    WHEN c.action IS NULL OR c.action NOT IN ('insert', 'update', 'deactivate') THEN 'unknown action'
    WHEN c.action IN ('update', 'deactivate') AND NOT EXISTS (SELECT 1 FROM deals d WHERE d.id = c.id) THEN 'unknown id'
    WHEN c.action IN ('insert', 'update') AND (c.name IS NULL OR c.name = '') THEN 'missing name'
    WHEN c.action IN ('insert', 'update') AND (c.price IS NULL OR c.price < 0) THEN 'bad price'
    WHEN c.action IN ('insert', 'update') AND (c.items IS NULL OR len(c.items) = 0) THEN 'no items'
    WHEN c.action IN ('insert', 'update') AND len(list_filter(c.items, lambda x: x.product_id IS NULL OR x.quantity IS NULL OR x.quantity <= 0)) > 0 THEN 'bad item'
  END AS reason
  FROM deal_changes c
), pt AS (
  SELECT action, id, max(seq) AS top FROM pv WHERE reason IS NULL AND id IS NOT NULL GROUP BY 1, 2
), dt AS (
  SELECT action, id, max(seq) AS top FROM dv WHERE reason IS NULL AND id IS NOT NULL GROUP BY 1, 2
)
SELECT 'product' AS source, v.seq,
       v.reason IS NULL AND NOT coalesce(v.seq < t.top, false) AS applied,
       CASE WHEN v.reason IS NULL AND coalesce(v.seq < t.top, false) THEN 'superseded' ELSE v.reason END AS reason
FROM pv v LEFT JOIN pt t ON t.action = v.action AND t.id = v.id
UNION ALL
SELECT 'deal', v.seq,
       v.reason IS NULL AND NOT coalesce(v.seq < t.top, false),
       CASE WHEN v.reason IS NULL AND coalesce(v.seq < t.top, false) THEN 'superseded' ELSE v.reason END
FROM dv v LEFT JOIN dt t ON t.action = v.action AND t.id = v.id
