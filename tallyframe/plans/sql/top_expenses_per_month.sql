-- The five largest expenses of each calendar month.
WITH ranked AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, *,
         row_number() OVER (PARTITION BY date_trunc('month', date)
                            ORDER BY amount DESC, id ASC, category ASC NULLS FIRST,
                                     description ASC NULLS FIRST) AS rn
  FROM expenses WHERE date IS NOT NULL AND amount IS NOT NULL)
SELECT month, CAST(rn AS INTEGER) AS rank, id, date, category, description, amount
FROM ranked WHERE rn <= 5
