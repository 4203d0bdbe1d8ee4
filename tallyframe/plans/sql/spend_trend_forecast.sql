-- Next month's spend per listed category from a least-squares line over the last twelve months.
WITH last AS (SELECT CAST(date_trunc('month', MAX(date)) AS DATE) AS l FROM expenses),
cats AS (SELECT * FROM (VALUES ('Food'), ('Transport'), ('Books'), ('Entertainment'),
                               ('Clothing'), ('Health'), ('Utilities'), ('Other')) t(category)),
tot AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS m, category, SUM(amount) AS total
  FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT c.category, x, CAST(last.l - to_months(CAST(11 - x AS INTEGER)) AS DATE) AS m
  FROM cats c, range(0, 12) r(x), last WHERE last.l IS NOT NULL),
y AS (
  SELECT g.category, CAST(g.x AS DOUBLE) AS x, CAST(COALESCE(t.total, 0) AS DOUBLE) AS y
  FROM grid g LEFT JOIN tot t ON t.category = g.category AND t.m = g.m)
SELECT category, CAST((SELECT l FROM last) + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       regr_intercept(y, x) + 12 * regr_slope(y, x) AS forecast,
       regr_slope(y, x) AS slope
FROM y GROUP BY category
