-- The stored ledger and those rows of the standing charges that it doesn't hold yet, under new ids.
WITH held AS (
  SELECT date, category, description, amount, COUNT(DISTINCT id) AS k FROM expenses GROUP BY ALL),
second AS (
  SELECT *, row_number() OVER (PARTITION BY date, category, description, amount ORDER BY id NULLS FIRST) AS place
  FROM (SELECT DISTINCT id, date, category, description, amount FROM standing_expenses)),
added AS (
  SELECT s.* FROM second s LEFT JOIN held h
    ON s.date IS NOT DISTINCT FROM h.date AND s.category IS NOT DISTINCT FROM h.category
    AND s.description IS NOT DISTINCT FROM h.description AND s.amount IS NOT DISTINCT FROM h.amount
  WHERE s.place > COALESCE(h.k, 0))
SELECT id, date, category, description, amount FROM expenses
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM expenses) + row_number() OVER (
    ORDER BY id NULLS FIRST, date NULLS FIRST, category NULLS FIRST, description NULLS FIRST, amount NULLS FIRST),
  date, category, description, amount
FROM added
