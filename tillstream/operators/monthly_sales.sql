WITH lines AS (
  SELECT order_id,
         sum(CASE WHEN product_id IS NOT NULL THEN total_price END) AS prev,
         sum(CASE WHEN deal_id IS NOT NULL THEN total_price END) AS drev
  FROM order_items GROUP BY order_id
), o AS (
  SELECT date_trunc('month', h.order_date)::DATE AS month, count(*) AS n,
         sum(h.total_amount) AS s, sum(l.prev) AS prev, sum(l.drev) AS drev
  FROM order_headers h LEFT JOIN lines l ON l.order_id = h.id
  WHERE h.order_date IS NOT NULL GROUP BY 1
), e AS (
  SELECT date_trunc('month', date)::DATE AS month, sum(amount) AS x
  FROM expenses WHERE date IS NOT NULL GROUP BY 1
)
SELECT coalesce(o.month, e.month) AS month,
       coalesce(o.n, 0)::BIGINT AS orders,
       coalesce(o.s, 0)::DECIMAL(18,2) AS sales,
       coalesce(o.prev, 0)::DECIMAL(18,2) AS product_revenue,
       coalesce(o.drev, 0)::DECIMAL(18,2) AS deal_revenue,
       coalesce(e.x, 0)::DECIMAL(18,2) AS expenses,
       (coalesce(o.s, 0) - coalesce(e.x, 0))::DECIMAL(18,2) AS net_cash
FROM o FULL OUTER JOIN e ON o.month = e.month
ORDER BY month
