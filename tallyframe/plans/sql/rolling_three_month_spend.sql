-- Each category's spend over its month and the two before.
WITH t AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, category,
         COALESCE(SUM(amount), 0) AS total
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT a.month, a.category,
       CAST(SUM(b.total) AS DECIMAL(18,2)) AS rolling_total,
       CAST(COUNT(*) AS INTEGER) AS months_present
FROM t a JOIN t b ON b.category = a.category
  AND b.month BETWEEN CAST(a.month - INTERVAL 2 MONTH AS DATE) AND a.month
GROUP BY a.month, a.category
