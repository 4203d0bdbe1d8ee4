-- Codes of staff text values by first appearance in row order.
WITH v AS (
  SELECT 'department' AS "column", department AS value, row_no FROM staff_records WHERE department IS NOT NULL
  UNION ALL
  SELECT 'education', education, row_no FROM staff_records WHERE education IS NOT NULL),
g AS (SELECT "column", value, MIN(row_no) AS first_row_no, COUNT(*) AS n_rows FROM v GROUP BY 1, 2)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY first_row_no) - 1 AS BIGINT) AS code,
       CAST(first_row_no AS BIGINT) AS first_row_no, CAST(n_rows AS BIGINT) AS n_rows
FROM g
