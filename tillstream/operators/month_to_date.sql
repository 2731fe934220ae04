WITH facts AS (
  SELECT order_date::DATE AS day, 1 AS n, total_amount AS sales, 0 AS spent FROM order_headers WHERE order_date IS NOT NULL
  UNION ALL
  SELECT date::DATE, 0, 0, amount FROM expenses WHERE date IS NOT NULL
), days AS (
  SELECT day, sum(n) AS n, sum(sales) AS sales, sum(spent) AS spent FROM facts GROUP BY day
)
SELECT a.day, sum(b.n) FILTER (b.day >= date_trunc('month', a.day))::BIGINT AS orders,
       sum(b.sales) FILTER (b.day >= date_trunc('month', a.day))::DECIMAL(18,2) AS sales,
       sum(b.spent) FILTER (b.day >= date_trunc('month', a.day))::DECIMAL(18,2) AS expenses,
       sum(b.sales - b.spent) FILTER (b.day >= date_trunc('month', a.day))::DECIMAL(18,2) AS net_cash,
       coalesce(sum(b.sales) FILTER (b.day <= a.day - INTERVAL 1 MONTH), 0)::DECIMAL(18,2) AS last_month_sales,
       coalesce(sum(b.sales - b.spent) FILTER (b.day <= a.day - INTERVAL 1 MONTH), 0)::DECIMAL(18,2) AS last_month_net_cash
FROM days a JOIN days b ON b.day BETWEEN date_trunc('month', a.day) - INTERVAL 1 MONTH AND a.day
GROUP BY a.day
