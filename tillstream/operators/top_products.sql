WITH sold AS (
  SELECT product_id, sum(quantity) AS q, sum(total_price) AS r
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT (row_number() OVER (ORDER BY s.r DESC, s.product_id))::INTEGER AS rank,
       s.product_id, p.name, p.category,
       s.q::BIGINT AS total_quantity, s.r::DECIMAL(18,2) AS total_revenue
FROM sold s JOIN products p ON p.id = s.product_id
ORDER BY s.r DESC, s.product_id
LIMIT {k}
