SELECT id, description, amount, quantity, category, date, created_at, unit FROM expenses
WHERE date >= TIMESTAMP '{day}' AND date < TIMESTAMP '{day_end}'
ORDER BY date DESC, id DESC
