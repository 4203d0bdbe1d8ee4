-- The twenty most frequent descriptions with their row counts and totals.
WITH c AS (
  SELECT description, COUNT(*) AS n_rows, COALESCE(SUM(amount), 0) AS total
  FROM expenses WHERE description IS NOT NULL GROUP BY description),
r AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, description ASC) AS rn FROM c)
SELECT CAST(rn AS INTEGER) AS rank, description, CAST(n_rows AS BIGINT) AS n_rows, CAST(total AS DECIMAL(18,2)) AS total
FROM r WHERE rn <= 20
