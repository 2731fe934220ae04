WITH kept AS (
  SELECT *, coalesce((unit_price * quantity)::DECIMAL(18,2), total_price) AS right_total
  FROM order_items WHERE order_id IN (SELECT id FROM order_headers WHERE id IS NOT NULL)
),
sums AS (SELECT order_id, sum(right_total)::DECIMAL(18,2) AS line_sum FROM kept GROUP BY 1)
SELECT 'order_items' AS table_name, id AS row_id, 'no_order' AS rule, order_id::VARCHAR AS old_value, NULL AS new_value
FROM order_items WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM order_headers WHERE id IS NOT NULL)
UNION ALL
SELECT 'order_items', id, 'line_total', total_price::VARCHAR, right_total::VARCHAR FROM kept WHERE total_price IS DISTINCT FROM right_total
UNION ALL
SELECT 'order_headers', id, 'order_total', total_amount::VARCHAR, line_sum::VARCHAR
FROM order_headers JOIN sums ON order_id = id WHERE line_sum IS NOT NULL AND total_amount IS DISTINCT FROM line_sum
UNION ALL
SELECT 'order_headers', id, 'walk_in', is_walk_in::VARCHAR, (customer_id IS NULL)::VARCHAR
FROM order_headers WHERE is_walk_in IS DISTINCT FROM (customer_id IS NULL)
