-- Monthly spend in categories that have no budget row.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, category,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS spent,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM expenses e
WHERE date IS NOT NULL AND category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM budgets b WHERE b.category = e.category)
GROUP BY 1, 2
