WITH s AS (
  SELECT coalesce(sum(total_amount), 0) AS v FROM order_headers
  WHERE order_date >= TIMESTAMP '{a}' AND order_date < TIMESTAMP '{b_end}'
), x AS (
  SELECT coalesce(sum(amount), 0) AS v FROM expenses
  WHERE date >= TIMESTAMP '{a}' AND date < TIMESTAMP '{b_end}'
)
SELECT s.v::DECIMAL(18,2) AS sales, x.v::DECIMAL(18,2) AS expenses,
       (s.v - x.v)::DECIMAL(18,2) AS net, (s.v - x.v) >= 0 AS is_positive,
       round(s.v - x.v, 0)::BIGINT AS net_whole
FROM s, x
