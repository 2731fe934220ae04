WITH r AS (
  SELECT * FROM order_headers
  WHERE order_date >= TIMESTAMP '{a}' AND order_date < TIMESTAMP '{b_end}'
), l AS (
  SELECT i.* FROM order_items i JOIN r ON r.id = i.order_id
)
SELECT 'summary' AS section, NULL::BIGINT AS item_id, NULL::VARCHAR AS label, NULL::VARCHAR AS category,
       NULL::TIMESTAMP AS order_date, count(*)::BIGINT AS orders, NULL::BIGINT AS quantity,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS sales
FROM r
UNION ALL
SELECT 'products', p.id, CASE WHEN p.id IS NULL THEN 'Unknown Product' ELSE any_value(p.name) END,
       coalesce(any_value(p.category), 'Uncategorized'), NULL, NULL,
       sum(l.quantity)::BIGINT, sum(l.total_price)::DECIMAL(18,2)
FROM l LEFT JOIN products p ON p.id = l.product_id WHERE l.product_id IS NOT NULL GROUP BY p.id
UNION ALL
SELECT 'deals', x.id, CASE WHEN x.id IS NULL THEN 'Unknown Deal' ELSE any_value(x.name) END,
       NULL, NULL, NULL, sum(l.quantity)::BIGINT, sum(l.total_price)::DECIMAL(18,2)
FROM l LEFT JOIN deals x ON x.id = l.deal_id WHERE l.deal_id IS NOT NULL GROUP BY x.id
UNION ALL
SELECT 'orders', r.id, coalesce(c.name, 'Walk-in'), NULL, r.order_date, NULL, NULL, r.total_amount
FROM r LEFT JOIN customers c ON c.id = r.customer_id
