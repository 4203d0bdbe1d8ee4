-- Numeric staff gaps filled with each column's mean rounded half to even to 4 places.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, experience FROM staff_records),
f AS (SELECT round_even(avg(age) * 10000, 0) / 10000 AS age, round_even(avg(salary) * 10000, 0) / 10000 AS salary,
             round_even(avg(score) * 10000, 0) / 10000 AS score,
             round_even(avg(CAST(experience AS DOUBLE)) * 10000, 0) / 10000 AS experience FROM s)
SELECT s.row_no, COALESCE(s.age, f.age) AS age, COALESCE(s.salary, f.salary) AS salary,
       COALESCE(s.score, f.score) AS score, COALESCE(CAST(s.experience AS DOUBLE), f.experience) AS experience
FROM s, f
