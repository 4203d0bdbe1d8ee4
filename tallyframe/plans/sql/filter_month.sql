-- Rows in the calendar month of the ledger's last dated day.
SELECT id, date, category, description, amount
FROM expenses
WHERE date_trunc('month', date) = (SELECT date_trunc('month', MAX(date)) FROM expenses)
