-- Each category's total against the calendar month before.
WITH t AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, category,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT a.month, a.category, a.total, b.total AS prev_total
  FROM t a LEFT JOIN t b ON b.category = a.category AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE))
SELECT month, category, total, prev_total,
       CAST(total - prev_total AS DECIMAL(18,2)) AS change,
       CASE WHEN prev_total <> 0 THEN CAST(total - prev_total AS DOUBLE) / CAST(prev_total AS DOUBLE) END AS pct_change
FROM j
