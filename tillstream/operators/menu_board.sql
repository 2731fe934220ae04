WITH parts AS (
  SELECT x.deal_id, string_agg(coalesce(x.quantity, 1) || 'x ' || p.name, ', ' ORDER BY x.id) AS includes
  FROM deal_items x JOIN products p ON p.id = x.product_id GROUP BY x.deal_id
), shown AS (
  SELECT 1 AS part, upper(coalesce(nullif(category, ''), 'Other')[1]) || coalesce(nullif(category, ''), 'Other')[2:] AS section,
         'product' AS item_type, id, name, price, NULL AS includes
  FROM products WHERE is_active
  UNION ALL
  SELECT 2, 'Deals', 'deal', d.id, d.name, d.price, coalesce(parts.includes, '')
  FROM deals d LEFT JOIN parts ON parts.deal_id = d.id WHERE d.is_active
)
SELECT row_number() OVER (ORDER BY part, section, name, id) AS position, section, item_type, id AS item_id, name,
       'Rs. ' || price::DECIMAL(18,2) AS price_label, includes
FROM shown
