-- Sum of every non-null amount.
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS total FROM expenses
