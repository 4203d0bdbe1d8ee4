-- Recurring standing charges whose amount changed since the latest earlier month with one.
WITH monthly AS (
  SELECT category, description, CAST(date_trunc('month', date) AS DATE) AS month, MIN(amount) AS amount, MAX(amount) AS most
  FROM standing_expenses
  WHERE date IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL AND amount > 0
  GROUP BY ALL),
steps AS (
  SELECT category, description, month, amount,
    COUNT(*) OVER (PARTITION BY category, description) AS months,
    LAG(month) OVER (PARTITION BY category, description ORDER BY month) AS previous_month,
    LAG(amount) OVER (PARTITION BY category, description ORDER BY month) AS previous_amount
  FROM monthly WHERE amount = most)
SELECT category, description, month, previous_month, previous_amount, amount, amount - previous_amount AS change
FROM steps
WHERE months >= 0.75 * (SELECT COUNT(DISTINCT month) FROM monthly) AND amount <> previous_amount
