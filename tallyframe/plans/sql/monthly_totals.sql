-- Spend and row count per calendar month.
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM expenses
WHERE date IS NOT NULL AND category IS NOT NULL
GROUP BY 1
