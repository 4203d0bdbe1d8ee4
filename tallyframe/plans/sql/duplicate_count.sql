-- Rows repeating an earlier staff row over the six data columns.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, experience FROM staff_records)
SELECT CAST((SELECT COUNT(*) FROM s) - (SELECT COUNT(*) FROM (SELECT DISTINCT age, salary, department, education, score, experience FROM s)) AS BIGINT) AS duplicates
