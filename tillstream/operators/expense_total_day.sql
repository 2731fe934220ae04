SELECT coalesce(sum(amount), 0)::DECIMAL(18,2) AS total FROM expenses
WHERE date >= TIMESTAMP '{day}' AND date < TIMESTAMP '{day_end}'
