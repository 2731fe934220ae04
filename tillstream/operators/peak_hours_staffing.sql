WITH per_day AS (
  SELECT order_date::DATE AS day, strftime(time_bucket(INTERVAL 15 minute, order_date), '%H:%M') AS quarter_start, count(*) AS n
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1, 2
),
calendar AS (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 day)) AS day FROM per_day),
weekdays AS (SELECT isodow(day) AS weekday, count(*) AS dates FROM calendar GROUP BY 1)
SELECT w.weekday::INTEGER AS weekday, quarter_start, sum(n)::BIGINT AS orders, sum(n)::DOUBLE / any_value(dates) AS avg_orders,
       max(n)::BIGINT AS busiest, sum(CASE WHEN day > (SELECT max(day) FROM per_day) - 56 THEN n ELSE 0 END)::BIGINT AS recent_orders,
       sum(CASE WHEN day > (SELECT max(day) FROM per_day) - 56 THEN n ELSE 0 END)::DOUBLE / 8 AS recent_avg
FROM per_day JOIN weekdays w ON w.weekday = isodow(day) GROUP BY 1, 2
