WITH d AS (
  SELECT * FROM order_headers
  WHERE order_date >= TIMESTAMP '{day}' AND order_date < TIMESTAMP '{day_end}'
), l AS (
  SELECT i.* FROM order_items i JOIN d ON d.id = i.order_id
)
SELECT 'summary' AS section, NULL::BIGINT AS item_id, NULL::VARCHAR AS label, NULL::VARCHAR AS category,
       count(*)::BIGINT AS orders, NULL::BIGINT AS quantity,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS sales
FROM d
UNION ALL
SELECT 'products', p.id, p.name, p.category, NULL, sum(l.quantity)::BIGINT, sum(l.total_price)::DECIMAL(18,2)
FROM l JOIN products p ON p.id = l.product_id GROUP BY p.id, p.name, p.category
UNION ALL
SELECT 'deals', x.id, x.name, NULL, NULL, sum(l.quantity)::BIGINT, sum(l.total_price)::DECIMAL(18,2)
FROM l JOIN deals x ON x.id = l.deal_id GROUP BY x.id, x.name
UNION ALL
SELECT 'hourly', NULL, strftime(order_date, '%H') || ':00', NULL, count(*)::BIGINT, NULL,
       sum(total_amount)::DECIMAL(18,2)
FROM d GROUP BY 3
