-- Category and description pairs present in at least 75% of the ledger's months.
WITH months AS (SELECT COUNT(DISTINCT date_trunc('month', date)) AS n FROM expenses WHERE date IS NOT NULL),
r AS (SELECT category, description, date_trunc('month', date) AS m, amount FROM expenses
      WHERE date IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL
        AND trim(description) <> '' AND trim(description) <> 'N/A')
SELECT category, description, CAST(COUNT(DISTINCT m) AS BIGINT) AS months_present, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS avg_amount
FROM r GROUP BY category, description
HAVING COUNT(DISTINCT m) >= 0.75 * (SELECT n FROM months)
