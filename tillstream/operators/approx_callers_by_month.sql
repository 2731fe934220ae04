WITH c AS (
  SELECT id,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12
                   AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '92')
              THEN '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
              ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS k
  FROM customers
)
SELECT date_trunc('month', o.order_date)::DATE AS month, count(DISTINCT c.k)::DOUBLE AS approx_callers,
       count(*)::BIGINT AS orders_with_phone
FROM order_headers o JOIN c ON c.id = o.customer_id
WHERE length(c.k) >= 10 AND o.order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
