-- One row per distinct ledger row.
SELECT DISTINCT id, date, category, description, amount FROM expenses
