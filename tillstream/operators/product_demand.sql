WITH l AS (
  SELECT i.*, CAST(o.order_date AS DATE) AS day
  FROM order_items i JOIN order_headers o ON o.id = i.order_id WHERE o.order_date IS NOT NULL
), direct AS (
  SELECT day, product_id, sum(quantity) AS q FROM l WHERE product_id IS NOT NULL GROUP BY 1, 2
), in_deals AS (
  SELECT l.day, di.product_id, sum(l.quantity * coalesce(di.quantity, 1)) AS q
  FROM l JOIN deal_items di ON di.deal_id = l.deal_id GROUP BY 1, 2
), both_ AS (
  SELECT coalesce(d.day, x.day) AS day, coalesce(d.product_id, x.product_id) AS product_id,
         coalesce(d.q, 0) AS dq, coalesce(x.q, 0) AS xq
  FROM direct d FULL OUTER JOIN in_deals x ON x.day = d.day AND x.product_id = d.product_id
)
SELECT b.day, b.product_id, p.name AS product_name, b.dq::BIGINT AS direct_quantity,
       b.xq::BIGINT AS deal_quantity, (b.dq + b.xq)::BIGINT AS total_quantity
FROM both_ b JOIN products p ON p.id = b.product_id
ORDER BY 1, 2
