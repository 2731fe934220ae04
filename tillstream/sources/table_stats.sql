SELECT 'products' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE is_active)::BIGINT AS active_count, max(updated_at) AS last_change FROM products
UNION ALL SELECT 'deals', count(*), count(*) FILTER (WHERE is_active), max(updated_at) FROM deals
UNION ALL SELECT 'deal_items', count(*), NULL, NULL FROM deal_items
UNION ALL SELECT 'customers', count(*), NULL, max(created_at) FROM customers
UNION ALL SELECT 'order_headers', count(*), NULL, max(order_date) FROM order_headers
UNION ALL SELECT 'order_items', count(*), NULL, NULL FROM order_items
UNION ALL SELECT 'expenses', count(*), NULL, max(created_at) FROM expenses
