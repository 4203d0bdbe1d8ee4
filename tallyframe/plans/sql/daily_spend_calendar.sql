-- Spend and row count for every day from the first to the last ledger date.
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT MIN(date) AS lo, MAX(date) AS hi FROM expenses) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL),
daily AS (
  SELECT date, SUM(amount) AS total, COUNT(*) AS n FROM expenses WHERE date IS NOT NULL GROUP BY date)
SELECT days.date, CAST(COALESCE(daily.total, 0) AS DECIMAL(18,2)) AS total,
       CAST(COALESCE(daily.n, 0) AS BIGINT) AS n_rows
FROM days LEFT JOIN daily ON daily.date = days.date
