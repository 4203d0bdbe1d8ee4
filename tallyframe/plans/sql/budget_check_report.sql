-- Each budget row against its category's spend in the month of the ledger's last dated day.
WITH spend AS (
  SELECT category, SUM(amount) AS spent
  FROM expenses
  WHERE date_trunc('month', date) = (SELECT date_trunc('month', MAX(date)) FROM expenses)
  GROUP BY category),
j AS (
  SELECT b.category,
         COALESCE(b.monthly_limit, 0) AS lim,
         COALESCE(s.spent, 0) AS spent
  FROM budgets b LEFT JOIN spend s ON s.category = b.category)
SELECT category,
       CAST(lim AS DECIMAL(18,2)) AS monthly_limit,
       CAST(spent AS DECIMAL(18,2)) AS spent,
       CAST(lim - spent AS DECIMAL(18,2)) AS remaining,
       CASE WHEN lim - spent >= 0 THEN 'ok' ELSE 'over' END AS status
FROM j
