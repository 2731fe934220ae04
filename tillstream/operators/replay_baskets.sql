WITH e AS (
  SELECT DISTINCT cart_id, seq, lower(trim(regexp_replace(action, '^\s+|\s+$', '', 'g'))) AS action,
         item_type, item_id
  FROM cart_events
), k AS (
  SELECT *, max(CASE WHEN action = 'clear' THEN seq END) OVER (PARTITION BY cart_id) AS last_clear
  FROM e WHERE action IN ('add', 'decrement', 'remove', 'clear')
), r AS (
  SELECT *, max(CASE WHEN action = 'remove' THEN seq END)
              OVER (PARTITION BY cart_id, item_type, item_id) AS last_remove
  FROM k WHERE action <> 'clear'
), d AS (
  SELECT cart_id, item_type, item_id, seq, CASE WHEN action = 'add' THEN 1 ELSE -1 END AS delta
  FROM r
  WHERE action IN ('add', 'decrement')
    AND seq > greatest(coalesce(last_clear, -1), coalesce(last_remove, -1))
), w AS (
  SELECT *, sum(delta) OVER (PARTITION BY cart_id, item_type, item_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM d
), q AS (
  SELECT cart_id, item_type, item_id, sum(delta) - least(0, min(s)) AS quantity
  FROM w GROUP BY 1, 2, 3
), menu AS (
  SELECT 'product' AS item_type, id AS item_id, price AS unit_price FROM products WHERE is_active
  UNION ALL SELECT 'deal', id, price FROM deals WHERE is_active
)
SELECT q.cart_id, q.item_type, q.item_id, q.quantity::BIGINT AS quantity, m.unit_price
FROM q JOIN menu m ON m.item_type = q.item_type AND m.item_id = q.item_id
WHERE q.quantity > 0
ORDER BY 1, 2, 3
