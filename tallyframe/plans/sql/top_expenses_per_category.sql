-- The five largest expenses of each category.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY amount DESC, id ASC, date ASC NULLS FIRST,
                                        description ASC NULLS FIRST) AS rn
  FROM expenses WHERE category IS NOT NULL AND amount IS NOT NULL)
SELECT category, CAST(rn AS INTEGER) AS rank, id, date, description, amount
FROM ranked WHERE rn <= 5
