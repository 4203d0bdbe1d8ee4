-- Spend per (year, category), per year and overall.
WITH rows_in AS (
  SELECT CAST(year(date) AS INTEGER) AS year, category, amount
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL)
SELECT year, category,
       CASE WHEN grouping(category) = 0 THEN 'category' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS level,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total
FROM rows_in
GROUP BY ROLLUP (year, category)
HAVING grouping(year) = 0 OR COUNT(*) > 0
