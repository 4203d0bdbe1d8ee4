-- The five largest amounts in display form.
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY amount DESC, id ASC, date ASC NULLS FIRST,
                               category ASC NULLS FIRST, description ASC NULLS FIRST) AS rn
  FROM expenses WHERE amount IS NOT NULL)
SELECT CAST(rn AS INTEGER) AS rank, id, strftime(date, '%Y-%m-%d') AS date, category, description,
       '$' || CAST(amount AS VARCHAR) AS amount
FROM ranked WHERE rn <= 5
