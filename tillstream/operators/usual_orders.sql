WITH callers AS (
  SELECT id, CASE WHEN length(digits) = 12 AND starts_with(digits, '92') THEN '0' || substr(digits, 3) ELSE digits END AS phone_key
  FROM (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers)
),
lines AS (
  SELECT order_id, CASE WHEN product_id IS NULL THEN 'deal' ELSE 'product' END AS item_type,
         coalesce(product_id, deal_id) AS item_id, sum(quantity)::BIGINT AS quantity
  FROM order_items WHERE product_id IS NOT NULL OR deal_id IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(quantity) > 0
),
baskets AS (
  SELECT order_id, string_agg(item_type || item_id || 'x' || quantity, ',' ORDER BY item_type, item_id) AS basket FROM lines GROUP BY 1
),
calls AS (
  SELECT phone_key, o.id AS order_id, order_date, basket, count(*) OVER (PARTITION BY phone_key, basket) AS times,
         count(*) OVER (PARTITION BY phone_key) AS orders
  FROM order_headers o JOIN callers c ON c.id = o.customer_id JOIN baskets b ON b.order_id = o.id WHERE length(phone_key) >= 10
),
usual AS (
  SELECT * FROM calls
  QUALIFY row_number() OVER (PARTITION BY phone_key ORDER BY times DESC, order_date DESC NULLS LAST, order_id DESC) = 1
),
menu AS (
  SELECT 'product' AS item_type, id AS item_id, price, is_active FROM products
  UNION ALL SELECT 'deal', id, price, is_active FROM deals
)
SELECT phone_key, item_type, item_id, quantity, times::BIGINT AS times, orders::BIGINT AS orders, order_date AS last_ordered,
       price AS unit_price, coalesce(is_active, false) AS available
FROM usual JOIN lines USING (order_id) LEFT JOIN menu USING (item_type, item_id)
