SELECT id, description, amount, quantity, category, date, created_at, unit FROM expenses
WHERE id NOT IN (SELECT id FROM expense_changes WHERE action = 'delete' AND id IS NOT NULL)
