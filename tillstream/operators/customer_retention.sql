WITH c AS (
  SELECT id,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12
                   AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '92')
              THEN '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
              ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS k
  FROM customers
), o AS (
  SELECT c.k, h.order_date FROM order_headers h JOIN c ON c.id = h.customer_id
  WHERE length(c.k) >= 10 AND h.order_date IS NOT NULL
), last_in_month AS (
  SELECT k, date_trunc('month', order_date)::DATE AS month, max(order_date) AS last_at FROM o GROUP BY 1, 2
)
SELECT m.month, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM o o2 WHERE o2.k = m.k AND o2.order_date > m.last_at
           AND o2.order_date <= m.last_at + INTERVAL 30 DAY))::BIGINT AS returning,
       CASE WHEN max(m.last_at) + INTERVAL 30 DAY <= (SELECT max(order_date) FROM o) THEN round(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM o o2 WHERE o2.k = m.k AND o2.order_date > m.last_at
           AND o2.order_date <= m.last_at + INTERVAL 30 DAY))::DOUBLE / count(*), 4) END AS return_rate
FROM last_in_month m GROUP BY 1 ORDER BY 1
