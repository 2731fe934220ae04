WITH c AS (
  SELECT id, name,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12
                   AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '92')
              THEN '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3)
              ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS k
  FROM customers
)
SELECT c.k AS phone_key, count(*)::BIGINT AS visits, sum(o.total_amount)::DECIMAL(18,2) AS spend,
       min(o.order_date) AS first_visit, max(o.order_date) AS last_visit,
       count(DISTINCT nullif(lower(regexp_replace(c.name, '^\s+|\s+$', '', 'g')), ''))::BIGINT AS names
FROM order_headers o JOIN c ON c.id = o.customer_id
WHERE length(c.k) >= 10
GROUP BY 1 ORDER BY 1
