-- Spend per category in the month of the ledger's last dated day.
SELECT category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS spent
FROM expenses
WHERE date_trunc('month', date) = (SELECT date_trunc('month', MAX(date)) FROM expenses)
  AND category IS NOT NULL
GROUP BY category
