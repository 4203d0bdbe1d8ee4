-- Rows and exact distinct descriptions per month; the approximate job must land within 5% of the second.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT description) AS BIGINT) AS approx_distinct
FROM expenses WHERE date IS NOT NULL GROUP BY 1
