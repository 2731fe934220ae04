SELECT 'products' AS table_name, count(*)::BIGINT AS row_count, 7 AS column_count FROM products
UNION ALL SELECT 'deals', count(*), 7 FROM deals
UNION ALL SELECT 'deal_items', count(*), 4 FROM deal_items
UNION ALL SELECT 'customers', count(*), 5 FROM customers
UNION ALL SELECT 'order_headers', count(*), 5 FROM order_headers
UNION ALL SELECT 'order_items', count(*), 7 FROM order_items
UNION ALL SELECT 'expenses', count(*), 8 FROM expenses
