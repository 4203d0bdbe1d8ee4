-- The first staff row of each group of rows equal over the data columns.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, experience FROM staff_records),
firsts AS (SELECT MIN(row_no) AS row_no FROM s GROUP BY age, salary, department, education, score, experience)
SELECT r.* FROM staff_records r JOIN firsts f ON f.row_no = r.row_no
