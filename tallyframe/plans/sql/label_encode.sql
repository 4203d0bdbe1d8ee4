-- Staff text values replaced by their first-appearance codes, -1 for null.
WITH v AS (
  SELECT 'department' AS col, department AS value, row_no FROM staff_records WHERE department IS NOT NULL
  UNION ALL
  SELECT 'education', education, row_no FROM staff_records WHERE education IS NOT NULL),
g AS (SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY MIN(row_no)) - 1 AS code FROM v GROUP BY 1, 2)
SELECT r.row_no, CAST(COALESCE(d.code, -1) AS BIGINT) AS department_code, CAST(COALESCE(e.code, -1) AS BIGINT) AS education_code
FROM staff_records r
LEFT JOIN g d ON d.col = 'department' AND d.value = r.department
LEFT JOIN g e ON e.col = 'education' AND e.value = r.education
