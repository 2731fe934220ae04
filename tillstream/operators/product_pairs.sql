WITH b AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN products p ON p.id = i.product_id
), n AS (SELECT count(DISTINCT order_id) AS n FROM b),
per AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= {min_orders}
)
SELECT p.product_a, p.product_b, p.together::BIGINT AS together, a.orders::BIGINT AS orders_a,
       bb.orders::BIGINT AS orders_b,
       p.together::DOUBLE * (SELECT n FROM n) / (a.orders::DOUBLE * bb.orders::DOUBLE) AS lift
FROM pairs p JOIN per a ON a.product_id = p.product_a JOIN per bb ON bb.product_id = p.product_b
ORDER BY 1, 2
