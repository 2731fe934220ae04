SELECT coalesce(sum(amount), 0)::DECIMAL(18,2) AS total, count(*)::BIGINT AS entries FROM expenses
WHERE date >= TIMESTAMP '{a}' AND date < TIMESTAMP '{b_end}'
