-- Spend and row count per category and ISO weekday.
SELECT category, CAST(isodow(date) AS INTEGER) AS weekday,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
