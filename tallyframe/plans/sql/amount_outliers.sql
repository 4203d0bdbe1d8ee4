-- Rows more than three sample deviations above their category's mean amount.
WITH st AS (
  SELECT category, COUNT(*) AS n, CAST(AVG(amount) AS DOUBLE) AS mu, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
  FROM expenses WHERE category IS NOT NULL AND amount IS NOT NULL GROUP BY category)
SELECT e.id, e.category, e.amount, st.mu AS category_mean, st.sd AS category_std,
       (CAST(e.amount AS DOUBLE) - st.mu) / st.sd AS z
FROM expenses e JOIN st ON st.category = e.category
WHERE e.amount IS NOT NULL AND st.n >= 2 AND st.sd > 0 AND CAST(e.amount AS DOUBLE) > st.mu + 3 * st.sd
