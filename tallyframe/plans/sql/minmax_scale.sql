-- Numeric staff columns min-max scaled over all rows, 6 places.
WITH s AS (SELECT row_no, CASE WHEN isnan(age) THEN NULL ELSE age END AS age, CASE WHEN isnan(salary) THEN NULL ELSE salary END AS salary, department, education, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, experience FROM staff_records),
t AS (SELECT row_no, age, salary, score, CAST(experience AS DOUBLE) AS experience FROM s),
st AS (SELECT
  COUNT(age) AS n_age, MIN(age) AS lo_age, MAX(age) AS hi_age, AVG(age) AS mu_age, STDDEV_SAMP(age) AS sd_age,
  COUNT(salary) AS n_salary, MIN(salary) AS lo_salary, MAX(salary) AS hi_salary, AVG(salary) AS mu_salary, STDDEV_SAMP(salary) AS sd_salary,
  COUNT(score) AS n_score, MIN(score) AS lo_score, MAX(score) AS hi_score, AVG(score) AS mu_score, STDDEV_SAMP(score) AS sd_score,
  COUNT(experience) AS n_experience, MIN(experience) AS lo_experience, MAX(experience) AS hi_experience, AVG(experience) AS mu_experience, STDDEV_SAMP(experience) AS sd_experience,
  0 AS _z FROM t)
SELECT s.row_no,
  CASE WHEN st.n_age = 0 THEN NULL WHEN st.hi_age = st.lo_age THEN 0.0 ELSE round_even((s.age - st.lo_age) / (st.hi_age - st.lo_age) * 1000000, 0) / 1000000 + 0.0 END AS age,
  CASE WHEN st.n_salary = 0 THEN NULL WHEN st.hi_salary = st.lo_salary THEN 0.0 ELSE round_even((s.salary - st.lo_salary) / (st.hi_salary - st.lo_salary) * 1000000, 0) / 1000000 + 0.0 END AS salary,
  CASE WHEN st.n_score = 0 THEN NULL WHEN st.hi_score = st.lo_score THEN 0.0 ELSE round_even((s.score - st.lo_score) / (st.hi_score - st.lo_score) * 1000000, 0) / 1000000 + 0.0 END AS score,
  CASE WHEN st.n_experience = 0 THEN NULL WHEN st.hi_experience = st.lo_experience THEN 0.0 ELSE round_even((s.experience - st.lo_experience) / (st.hi_experience - st.lo_experience) * 1000000, 0) / 1000000 + 0.0 END AS experience
FROM t s, st
