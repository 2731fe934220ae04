-- customer_identities is the result of the job of that name.
WITH r AS (
  SELECT c.*, i.identity_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS n, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS p,
         regexp_replace(address, '^\s+|\s+$', '', 'g') AS a, coalesce(created_at, TIMESTAMP '0001-01-01') AS moment
  FROM customers c JOIN customer_identities i ON i.customer_id = c.id
), people AS (
  SELECT identity_id AS customer_id, last(n ORDER BY moment, id) FILTER (n <> '') AS name, last(p ORDER BY moment, id) FILTER (p <> '') AS phone,
         last(a ORDER BY moment, id) FILTER (a <> '') AS address, count(*) AS records, min(created_at) AS created_at
  FROM r GROUP BY identity_id
), bought AS (
  SELECT i.identity_id AS customer_id, count(*) AS orders, sum(total_amount) AS spend, max(order_date) AS last_order
  FROM order_headers o JOIN customer_identities i ON i.customer_id = o.customer_id GROUP BY i.identity_id
)
SELECT customer_id, name, phone, address, created_at, records, coalesce(orders, 0) AS orders,
       coalesce(spend, 0)::DECIMAL(18,2) AS spend, last_order
FROM people LEFT JOIN bought USING (customer_id)
