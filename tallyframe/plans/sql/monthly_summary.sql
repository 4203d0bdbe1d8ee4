-- Spend per calendar month and category; null dates and categories left out.
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       category,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total
FROM expenses
WHERE date IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
