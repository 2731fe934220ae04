WITH l AS (
  SELECT order_id, count(*) AS n, sum(unit_price * quantity) AS s FROM order_items GROUP BY order_id
)
SELECT o.id AS order_id, coalesce(l.n, 0)::BIGINT AS line_count,
       coalesce(l.s, 0)::DECIMAL(18,2) AS line_sum, o.total_amount AS stored_total,
       coalesce(l.s, 0)::DECIMAL(18,2) = o.total_amount AS matches
FROM order_headers o LEFT JOIN l ON l.order_id = o.id
