WITH o AS (
  SELECT CAST(order_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS s
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
), e AS (
  SELECT CAST(date AS DATE) AS day, sum(amount) AS x
  FROM expenses WHERE date IS NOT NULL GROUP BY 1
)
SELECT coalesce(o.day, e.day) AS day,
       coalesce(o.n, 0)::BIGINT AS orders,
       coalesce(o.s, 0)::DECIMAL(18,2) AS sales,
       CASE WHEN coalesce(o.n, 0) = 0 THEN 0
            ELSE round(o.s::DECIMAL(38,10) / o.n, 2) END::DECIMAL(18,2) AS avg_order_value,
       coalesce(e.x, 0)::DECIMAL(18,2) AS expenses,
       (coalesce(o.s, 0) - coalesce(e.x, 0))::DECIMAL(18,2) AS net_cash,
       (coalesce(o.s, 0) - coalesce(e.x, 0)) >= 0 AS is_positive
FROM o FULL OUTER JOIN e ON o.day = e.day
ORDER BY day
