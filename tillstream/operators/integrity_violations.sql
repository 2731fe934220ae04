SELECT DISTINCT * FROM (
  SELECT 'products' AS table_name, id AS row_id, 'duplicate_id' AS rule FROM products GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'deals', id, 'duplicate_id' FROM deals GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'deal_items', id, 'duplicate_id' FROM deal_items GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'customers', id, 'duplicate_id' FROM customers GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'order_headers', id, 'duplicate_id' FROM order_headers GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'order_items', id, 'duplicate_id' FROM order_items GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'expenses', id, 'duplicate_id' FROM expenses GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'products', id, 'null_required' FROM products WHERE id IS NULL OR name IS NULL OR price IS NULL
  UNION ALL SELECT 'deals', id, 'null_required' FROM deals WHERE id IS NULL OR name IS NULL OR price IS NULL
  UNION ALL SELECT 'deal_items', id, 'null_required' FROM deal_items WHERE id IS NULL OR deal_id IS NULL OR product_id IS NULL
  UNION ALL SELECT 'customers', id, 'null_required' FROM customers WHERE id IS NULL
  UNION ALL SELECT 'order_headers', id, 'null_required' FROM order_headers WHERE id IS NULL OR total_amount IS NULL
  UNION ALL SELECT 'order_items', id, 'null_required' FROM order_items
    WHERE id IS NULL OR order_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_price IS NULL
  UNION ALL SELECT 'expenses', id, 'null_required' FROM expenses WHERE id IS NULL OR description IS NULL OR amount IS NULL
  UNION ALL SELECT 'deal_items', id, 'orphan_deal' FROM deal_items x
    WHERE deal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deals d WHERE d.id = x.deal_id)
  UNION ALL SELECT 'deal_items', id, 'orphan_product' FROM deal_items x
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = x.product_id)
  UNION ALL SELECT 'order_items', id, 'orphan_order' FROM order_items x
    WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.id = x.order_id)
  UNION ALL SELECT 'order_items', id, 'orphan_product' FROM order_items x
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = x.product_id)
  UNION ALL SELECT 'order_items', id, 'orphan_deal' FROM order_items x
    WHERE deal_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM deals d WHERE d.id = x.deal_id)
  UNION ALL SELECT 'order_items', id, 'no_item' FROM order_items WHERE product_id IS NULL AND deal_id IS NULL
  UNION ALL SELECT 'order_headers', id, 'orphan_customer' FROM order_headers x
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = x.customer_id)
  UNION ALL SELECT 'order_headers', id, 'no_lines' FROM order_headers x
    WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = x.id)
  UNION ALL SELECT 'order_headers', o.id, 'total_mismatch' FROM order_headers o
    JOIN (SELECT order_id, sum(total_price) AS s FROM order_items GROUP BY order_id) l ON l.order_id = o.id
    WHERE o.total_amount IS DISTINCT FROM l.s
)
