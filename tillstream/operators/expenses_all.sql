SELECT id, description, amount, quantity, category, date, created_at, unit FROM expenses
ORDER BY date DESC NULLS LAST, id DESC
