WITH per_order AS (
  SELECT order_id, count(*) AS lines,
         count(DISTINCT CASE WHEN product_id IS NOT NULL THEN 'p' || product_id::VARCHAR
                             WHEN deal_id IS NOT NULL THEN 'd' || deal_id::VARCHAR END) AS items
  FROM order_items GROUP BY order_id
)
SELECT date_trunc('month', o.order_date)::DATE AS month, count(*)::BIGINT AS orders,
       round(avg(p.lines), 3) AS avg_lines, round(avg(p.items), 3) AS avg_items
FROM per_order p JOIN order_headers o ON o.id = p.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
