SELECT 'products' AS table_name, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE name IS NOT NULL AND price IS NOT NULL)::BIGINT AS rows_out,
       count(*) FILTER (WHERE name IS NULL OR price IS NULL)::BIGINT AS rows_rejected,
       count(*) FILTER (WHERE is_active IS NULL)::BIGINT AS defaults_filled FROM products
UNION ALL SELECT 'deals', count(*), count(*) FILTER (WHERE name IS NOT NULL AND price IS NOT NULL),
       count(*) FILTER (WHERE name IS NULL OR price IS NULL), count(*) FILTER (WHERE is_active IS NULL) FROM deals
UNION ALL SELECT 'deal_items', count(*), count(*) FILTER (WHERE deal_id IS NOT NULL AND product_id IS NOT NULL),
       count(*) FILTER (WHERE deal_id IS NULL OR product_id IS NULL), count(*) FILTER (WHERE quantity IS NULL) FROM deal_items
UNION ALL SELECT 'customers', count(*), count(*), 0, 0 FROM customers
UNION ALL SELECT 'order_headers', count(*), count(*) FILTER (WHERE total_amount IS NOT NULL),
       count(*) FILTER (WHERE total_amount IS NULL), count(*) FILTER (WHERE is_walk_in IS NULL) FROM order_headers
UNION ALL SELECT 'order_items', count(*),
       count(*) FILTER (WHERE order_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL),
       count(*) FILTER (WHERE order_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_price IS NULL),
       0 FROM order_items
UNION ALL SELECT 'expenses', count(*), count(*) FILTER (WHERE description IS NOT NULL AND amount IS NOT NULL),
       count(*) FILTER (WHERE description IS NULL OR amount IS NULL), count(*) FILTER (WHERE quantity IS NULL) FROM expenses
