-- Monthly spend with one column per listed category and one for the rest.
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Food'), 0) AS DECIMAL(18,2)) AS food,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Transport'), 0) AS DECIMAL(18,2)) AS transport,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Books'), 0) AS DECIMAL(18,2)) AS books,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Entertainment'), 0) AS DECIMAL(18,2)) AS entertainment,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Clothing'), 0) AS DECIMAL(18,2)) AS clothing,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Health'), 0) AS DECIMAL(18,2)) AS health,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Utilities'), 0) AS DECIMAL(18,2)) AS utilities,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category = 'Other'), 0) AS DECIMAL(18,2)) AS other,
  CAST(COALESCE(SUM(amount) FILTER (WHERE category IS NULL OR category NOT IN
       ('Food','Transport','Books','Entertainment','Clothing','Health','Utilities','Other')), 0)
       AS DECIMAL(18,2)) AS unlisted
FROM expenses WHERE date IS NOT NULL
GROUP BY 1
