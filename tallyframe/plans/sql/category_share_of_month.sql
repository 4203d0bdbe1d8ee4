-- Each category's share of its month's spend.
WITH t AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, category,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT month, category, total,
       CAST(SUM(total) OVER (PARTITION BY month) AS DECIMAL(18,2)) AS month_total,
       CASE WHEN SUM(total) OVER (PARTITION BY month) <> 0
            THEN CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM t
