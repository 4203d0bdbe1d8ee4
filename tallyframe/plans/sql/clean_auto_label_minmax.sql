-- Median/mode filling, repeats removed, label codes, min-max scaling of every column.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, CAST(experience AS DOUBLE) AS experience FROM staff_records),
f AS (SELECT (SELECT round_even(median(age) * 10000, 0) / 10000 FROM s) AS f_age, (SELECT round_even(median(salary) * 10000, 0) / 10000 FROM s) AS f_salary, (SELECT round_even(median(score) * 10000, 0) / 10000 FROM s) AS f_score, (SELECT round_even(median(experience) * 10000, 0) / 10000 FROM s) AS f_experience, (SELECT department FROM s WHERE department IS NOT NULL GROUP BY department ORDER BY COUNT(*) DESC, department ASC LIMIT 1) AS f_department, (SELECT education FROM s WHERE education IS NOT NULL GROUP BY education ORDER BY COUNT(*) DESC, education ASC LIMIT 1) AS f_education),
filled AS (SELECT s.row_no, COALESCE(s.age, f.f_age) AS age, COALESCE(s.salary, f.f_salary) AS salary, COALESCE(s.department, f.f_department) AS department, COALESCE(s.education, f.f_education) AS education, COALESCE(s.score, f.f_score) AS score, COALESCE(s.experience, f.f_experience) AS experience FROM s, f),
deduped AS (
  SELECT * FROM filled WHERE row_no IN (
    SELECT MIN(row_no) FROM filled GROUP BY age, salary, department, education, score, experience)),
firsts AS (
  SELECT 'department' AS col, department AS value, MIN(row_no) AS first FROM deduped WHERE department IS NOT NULL GROUP BY department
  UNION ALL SELECT 'education' AS col, education AS value, MIN(row_no) AS first FROM deduped WHERE education IS NOT NULL GROUP BY education),
codes AS (SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY first) - 1 AS code FROM firsts),
encoded AS (
  SELECT d.row_no, d.age, d.salary, CAST(COALESCE(l_department.code, -1) AS DOUBLE) AS department, CAST(COALESCE(l_education.code, -1) AS DOUBLE) AS education, d.score, d.experience
  FROM deduped d
  LEFT JOIN codes l_department ON l_department.col = 'department' AND l_department.value = d.department
  LEFT JOIN codes l_education ON l_education.col = 'education' AND l_education.value = d.education),
st AS (SELECT
  COUNT(age) AS n_age, MIN(age) AS lo_age, MAX(age) AS hi_age, AVG(age) AS mu_age, STDDEV_SAMP(age) AS sd_age,
  COUNT(salary) AS n_salary, MIN(salary) AS lo_salary, MAX(salary) AS hi_salary, AVG(salary) AS mu_salary, STDDEV_SAMP(salary) AS sd_salary,
  COUNT(department) AS n_department, MIN(department) AS lo_department, MAX(department) AS hi_department, AVG(department) AS mu_department, STDDEV_SAMP(department) AS sd_department,
  COUNT(education) AS n_education, MIN(education) AS lo_education, MAX(education) AS hi_education, AVG(education) AS mu_education, STDDEV_SAMP(education) AS sd_education,
  COUNT(score) AS n_score, MIN(score) AS lo_score, MAX(score) AS hi_score, AVG(score) AS mu_score, STDDEV_SAMP(score) AS sd_score,
  COUNT(experience) AS n_experience, MIN(experience) AS lo_experience, MAX(experience) AS hi_experience, AVG(experience) AS mu_experience, STDDEV_SAMP(experience) AS sd_experience
FROM encoded)
SELECT e.row_no,
  CASE WHEN st.n_age = 0 THEN NULL WHEN st.hi_age = st.lo_age THEN 0.0 ELSE round_even((e.age - st.lo_age) / (st.hi_age - st.lo_age) * 1000000, 0) / 1000000 + 0.0 END AS age,
  CASE WHEN st.n_salary = 0 THEN NULL WHEN st.hi_salary = st.lo_salary THEN 0.0 ELSE round_even((e.salary - st.lo_salary) / (st.hi_salary - st.lo_salary) * 1000000, 0) / 1000000 + 0.0 END AS salary,
  CASE WHEN st.n_department = 0 THEN NULL WHEN st.hi_department = st.lo_department THEN 0.0 ELSE round_even((e.department - st.lo_department) / (st.hi_department - st.lo_department) * 1000000, 0) / 1000000 + 0.0 END AS department,
  CASE WHEN st.n_education = 0 THEN NULL WHEN st.hi_education = st.lo_education THEN 0.0 ELSE round_even((e.education - st.lo_education) / (st.hi_education - st.lo_education) * 1000000, 0) / 1000000 + 0.0 END AS education,
  CASE WHEN st.n_score = 0 THEN NULL WHEN st.hi_score = st.lo_score THEN 0.0 ELSE round_even((e.score - st.lo_score) / (st.hi_score - st.lo_score) * 1000000, 0) / 1000000 + 0.0 END AS score,
  CASE WHEN st.n_experience = 0 THEN NULL WHEN st.hi_experience = st.lo_experience THEN 0.0 ELSE round_even((e.experience - st.lo_experience) / (st.hi_experience - st.lo_experience) * 1000000, 0) / 1000000 + 0.0 END AS experience
FROM encoded e, st
