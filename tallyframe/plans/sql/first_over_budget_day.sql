-- First day each month a budgeted category's month-to-date spend exceeds its limit.
WITH d AS (
  SELECT date, category, COALESCE(SUM(amount), 0) AS day_total
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT date, category,
         SUM(day_total) OVER (PARTITION BY category, date_trunc('month', date) ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mtd
  FROM d),
o AS (
  SELECT CAST(date_trunc('month', m.date) AS DATE) AS month, m.category, m.date, m.mtd, b.monthly_limit,
         row_number() OVER (PARTITION BY date_trunc('month', m.date), m.category ORDER BY m.date) AS rn
  FROM m JOIN budgets b ON b.category = m.category
  WHERE b.monthly_limit IS NOT NULL AND m.mtd > b.monthly_limit)
SELECT month, category, date AS first_day, CAST(mtd AS DECIMAL(18,2)) AS month_to_date,
       CAST(monthly_limit AS DECIMAL(18,2)) AS monthly_limit
FROM o WHERE rn = 1
