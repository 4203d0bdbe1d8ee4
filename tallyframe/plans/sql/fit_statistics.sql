-- Statistics fitted for each numeric staff column over present cells.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, experience FROM staff_records),
t AS (SELECT age, salary, score, CAST(experience AS DOUBLE) AS experience FROM s),
u AS (SELECT 'age' AS col, 1 AS p, age AS x FROM t UNION ALL SELECT 'salary', 2, salary FROM t
      UNION ALL SELECT 'score', 3, score FROM t UNION ALL SELECT 'experience', 4, experience FROM t)
SELECT col AS "column", CAST(COUNT(x) AS BIGINT) AS n_present, CAST(COUNT(*) - COUNT(x) AS BIGINT) AS n_missing,
       median(x) AS median, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM u GROUP BY col
