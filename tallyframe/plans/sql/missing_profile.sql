-- Missing cells (null or NaN) per staff data column, count and percentage.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, experience FROM staff_records),
c AS (SELECT COUNT(*) AS n,
             COUNT(*) - COUNT(age) AS m1, COUNT(*) - COUNT(salary) AS m2, COUNT(*) - COUNT(department) AS m3,
             COUNT(*) - COUNT(education) AS m4, COUNT(*) - COUNT(score) AS m5, COUNT(*) - COUNT(experience) AS m6
      FROM s)
SELECT CAST(p AS INTEGER) AS position, col AS "column", CAST(m AS BIGINT) AS missing,
       CASE WHEN n > 0 THEN round_even(CAST(m AS DOUBLE) / n * 100 * 100, 0) / 100 ELSE 0.0 END + 0.0 AS missing_pct
FROM c, (VALUES (1, 'age'), (2, 'salary'), (3, 'department'), (4, 'education'), (5, 'score'), (6, 'experience')) v(p, col),
LATERAL (SELECT CASE p WHEN 1 THEN m1 WHEN 2 THEN m2 WHEN 3 THEN m3 WHEN 4 THEN m4 WHEN 5 THEN m5 ELSE m6 END AS m)
