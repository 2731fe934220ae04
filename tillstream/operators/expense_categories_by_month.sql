SELECT date_trunc('month', date)::DATE AS month,
       coalesce(nullif(lower(trim(category, E' \t')), ''), 'uncategorized') AS category_key,
       sum(amount)::DECIMAL(18,2) AS total, count(*)::BIGINT AS entries
FROM expenses WHERE date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
