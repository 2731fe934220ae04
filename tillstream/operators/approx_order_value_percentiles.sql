WITH r AS (
  SELECT date_trunc('month', order_date)::DATE AS month, total_amount,
         row_number() OVER (PARTITION BY date_trunc('month', order_date) ORDER BY total_amount) AS rn,
         count(*) OVER (PARTITION BY date_trunc('month', order_date)) AS n
  FROM order_headers WHERE order_date IS NOT NULL
)
SELECT month, any_value(n)::BIGINT AS orders,
       max(CASE WHEN rn = ceil(0.5 * n) THEN total_amount END) AS p50,
       max(CASE WHEN rn = ceil(0.9 * n) THEN total_amount END) AS p90,
       max(CASE WHEN rn = ceil(0.99 * n) THEN total_amount END) AS p99
FROM r GROUP BY month ORDER BY month
