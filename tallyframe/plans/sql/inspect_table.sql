-- Table-level quality report of the staff table.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, experience FROM staff_records)
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(6 AS INTEGER) AS n_columns, CAST(COUNT(*) * 6 AS BIGINT) AS n_cells,
       CAST(6 * COUNT(*) - COUNT(age) - COUNT(salary) - COUNT(department) - COUNT(education) - COUNT(score) - COUNT(experience) AS BIGINT) AS missing_cells,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT age, salary, department, education, score, experience FROM s)) AS BIGINT) AS duplicates,
       'age,salary,score,experience' AS numeric_columns, 'department,education' AS categorical_columns
FROM s
