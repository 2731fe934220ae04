WITH sold AS (
  SELECT deal_id, sum(quantity) AS q, sum(total_price) AS r
  FROM order_items WHERE deal_id IS NOT NULL GROUP BY deal_id
)
SELECT (row_number() OVER (ORDER BY s.r DESC, s.deal_id))::INTEGER AS rank,
       s.deal_id, d.name,
       s.q::BIGINT AS total_quantity, s.r::DECIMAL(18,2) AS total_revenue
FROM sold s JOIN deals d ON d.id = s.deal_id
ORDER BY s.r DESC, s.deal_id
LIMIT {k}
