-- Groups of rows with equal date, category, description and amount (nulls equal).
SELECT date, category, description, amount, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT id) AS BIGINT) AS n_ids
FROM expenses GROUP BY date, category, description, amount HAVING COUNT(*) >= 2
