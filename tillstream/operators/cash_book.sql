WITH entries AS (
  SELECT order_date::DATE AS day, 0 AS part, 'sales' AS entry, sum(total_amount)::DECIMAL(18,2) AS amount, NULL::TIMESTAMP AS moment,
         NULL::BIGINT AS expense_id, NULL AS description, NULL AS category, NULL AS quantity_label
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY order_date::DATE
  UNION ALL
  SELECT date::DATE, 1, 'expense', -amount, date, id, description, coalesce(nullif(category, ''), 'General'),
         coalesce(quantity, 1) || CASE WHEN coalesce(unit, '') = '' THEN '' ELSE ' ' || unit END
  FROM expenses WHERE date IS NOT NULL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY part, moment, expense_id) AS entry_no, entry, amount,
       (sum(amount) OVER (PARTITION BY date_trunc('month', day) ORDER BY day, part, moment, expense_id
                          ROWS UNBOUNDED PRECEDING))::DECIMAL(18,2) AS month_balance,
       expense_id, description, category, quantity_label
FROM entries
