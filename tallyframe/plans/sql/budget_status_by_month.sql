-- The budget check for every month holding a dated ledger row.
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM expenses WHERE date IS NOT NULL),
spend AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, category, SUM(amount) AS spent
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT m.month, b.category, COALESCE(b.monthly_limit, 0) AS lim, COALESCE(s.spent, 0) AS spent
  FROM months m CROSS JOIN budgets b
  LEFT JOIN spend s ON s.month = m.month AND s.category = b.category)
SELECT month, category,
       CAST(lim AS DECIMAL(18,2)) AS monthly_limit,
       CAST(spent AS DECIMAL(18,2)) AS spent,
       CAST(lim - spent AS DECIMAL(18,2)) AS remaining,
       CASE WHEN lim - spent >= 0 THEN 'ok' ELSE 'over' END AS status
FROM j
