-- Each cart is replayed one event after another; a state holds the units on every line so far.
WITH RECURSIVE e AS (
  SELECT cart_id, seq, action, item_type, item_id, row_number() OVER (PARTITION BY cart_id, item_type, item_id ORDER BY seq) AS step
  FROM (
    SELECT c.cart_id, c.seq, c.action, m.item_type, m.item_id
    FROM (SELECT DISTINCT cart_id, seq, lower(trim(regexp_replace(action, '^\s+|\s+$', '', 'g'))) AS action, item_type, item_id FROM cart_events) c
    JOIN (SELECT DISTINCT cart_id, item_type, item_id FROM cart_events WHERE item_id IS NOT NULL) m
      ON m.cart_id = c.cart_id AND (lower(trim(c.action)) = 'clear' OR (m.item_type = c.item_type AND m.item_id = c.item_id))
    WHERE c.action IN ('add', 'decrement', 'remove', 'clear'))
), walk AS (
  SELECT cart_id, item_type, item_id, 0::BIGINT AS step, 0 AS units, 0 AS added, 0 AS decremented, 0 AS removed, 0 AS cleared
  FROM (SELECT DISTINCT cart_id, item_type, item_id FROM e)
  UNION ALL
  SELECT e.cart_id, e.item_type, e.item_id, e.step,
         CASE e.action WHEN 'add' THEN units + 1 WHEN 'decrement' THEN greatest(units - 1, 0) ELSE 0 END,
         added + (e.action = 'add')::INT, decremented + (e.action = 'decrement' AND units > 0)::INT,
         removed + CASE WHEN e.action = 'remove' THEN units ELSE 0 END, cleared + CASE WHEN e.action = 'clear' THEN units ELSE 0 END
  FROM walk w JOIN e ON e.cart_id = w.cart_id AND e.item_type = w.item_type AND e.item_id = w.item_id AND e.step = w.step + 1
), ends AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY cart_id, item_type, item_id ORDER BY step DESC) = 1
), menu AS (
  SELECT 'product' AS item_type, id AS item_id, name FROM products WHERE is_active
  UNION ALL SELECT 'deal', id, name FROM deals WHERE is_active
)
SELECT item_type, item_id, any_value(name) AS name, sum(added)::BIGINT AS added, sum(decremented)::BIGINT AS decremented,
       sum(removed)::BIGINT AS removed, sum(cleared)::BIGINT AS cleared, sum(units)::BIGINT AS kept, count(*)::BIGINT AS carts,
       count(*) FILTER (units = 0)::BIGINT AS voided_carts, (sum(added) - sum(units)) / sum(added)::DOUBLE AS void_share
FROM ends JOIN menu USING (item_type, item_id) WHERE added > 0 GROUP BY item_type, item_id
