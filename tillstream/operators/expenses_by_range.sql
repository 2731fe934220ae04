SELECT id, description, amount, quantity, category, date, created_at, unit FROM expenses
WHERE date >= TIMESTAMP '{a}' AND date < TIMESTAMP '{b_end}'
ORDER BY date DESC, id DESC
