WITH placed AS ({place_orders.sql}), added AS ({expenses_insert.sql}), edited AS ({expenses_update.sql}),
facts AS (
  SELECT 'old' AS state, order_date AS moment, 1 AS n, total_amount AS sale, 0 AS spent FROM order_headers
  UNION ALL SELECT 'old', date, 0, 0, amount FROM expenses
  UNION ALL SELECT 'new', order_date, 1, total_amount, 0 FROM order_headers
  UNION ALL SELECT 'new', order_date, 1, total_amount, 0 FROM placed WHERE accepted
  UNION ALL SELECT 'new', date, 0, 0, amount FROM added
  UNION ALL SELECT 'new', date, 0, 0, amount FROM edited
            WHERE id NOT IN (SELECT id FROM expense_changes WHERE action = 'delete' AND id IS NOT NULL)
), days AS (
  SELECT moment::DATE AS day,
         coalesce(sum(n) FILTER (state = 'old'), 0)::BIGINT AS orders_before, coalesce(sum(n) FILTER (state = 'new'), 0)::BIGINT AS orders_after,
         coalesce(sum(sale) FILTER (state = 'old'), 0)::DECIMAL(18,2) AS sales_before,
         coalesce(sum(sale) FILTER (state = 'new'), 0)::DECIMAL(18,2) AS sales_after,
         coalesce(sum(spent) FILTER (state = 'old'), 0)::DECIMAL(18,2) AS expenses_before,
         coalesce(sum(spent) FILTER (state = 'new'), 0)::DECIMAL(18,2) AS expenses_after
  FROM facts WHERE moment IS NOT NULL GROUP BY moment::DATE
)
SELECT *, (sales_after - expenses_after)::DECIMAL(18,2) AS net_cash_after FROM days
WHERE (orders_before, sales_before, expenses_before) <> (orders_after, sales_after, expenses_after)
