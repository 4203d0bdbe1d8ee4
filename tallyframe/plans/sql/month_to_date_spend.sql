-- Daily spend per category and the running total within the month.
WITH d AS (
  SELECT date, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS day_total
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT date, category, day_total,
       CAST(SUM(day_total) OVER (PARTITION BY category, date_trunc('month', date) ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS month_to_date
FROM d
