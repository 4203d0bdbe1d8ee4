-- Monthly summary ranked within each month, plus one total line per month.
WITH detail AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, category,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total
  FROM expenses
  WHERE date IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2)
SELECT month, category, total,
       CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC, category ASC) AS INTEGER) AS rank
FROM detail
UNION ALL
SELECT month, NULL, CAST(SUM(total) AS DECIMAL(18,2)), CAST(NULL AS INTEGER)
FROM detail GROUP BY month
