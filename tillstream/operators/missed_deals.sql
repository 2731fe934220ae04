WITH need AS (
  SELECT deal_id, product_id, sum(coalesce(quantity, 1)) AS needed FROM deal_items
  WHERE product_id IS NOT NULL GROUP BY 1, 2 HAVING sum(coalesce(quantity, 1)) > 0
),
bought AS (
  SELECT order_id, product_id, sum(quantity) AS bought, min(unit_price) AS lowest FROM order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2
)
SELECT b.order_id, d.id AS deal_id, sum(needed * lowest)::DECIMAL(18,2) AS separate_price, any_value(d.price) AS deal_price,
       (sum(needed * lowest) - any_value(d.price))::DECIMAL(18,2) AS saving
FROM deals d JOIN need n ON n.deal_id = d.id JOIN bought b ON b.product_id = n.product_id AND bought >= needed
WHERE d.is_active GROUP BY 1, 2 HAVING count(*) = (SELECT count(*) FROM need WHERE need.deal_id = d.id)
