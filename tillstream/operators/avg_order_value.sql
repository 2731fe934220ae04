WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(TIMESTAMP '{a}', TIMESTAMP '{b}', INTERVAL 1 DAY) t(d)
), per_day AS (
  SELECT CAST(order_date AS DATE) AS day, count(*) AS n, sum(total_amount) AS s
  FROM order_headers
  WHERE order_date >= TIMESTAMP '{a}' AND order_date < TIMESTAMP '{b_end}'
  GROUP BY 1
)
SELECT d.day,
       coalesce(p.n, 0)::BIGINT AS orders,
       coalesce(p.s, 0)::DECIMAL(18,2) AS sales,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0
            ELSE round(p.s::DECIMAL(38,10) / p.n, 2) END::DECIMAL(18,2) AS avg_order_value,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0
            ELSE round(p.s::DECIMAL(38,10) / p.n, 0) END::BIGINT AS avg_whole
FROM days d LEFT JOIN per_day p ON p.day = d.day
ORDER BY d.day
