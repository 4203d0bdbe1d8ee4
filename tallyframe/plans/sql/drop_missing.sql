-- Staff rows with every data cell present.
SELECT * FROM staff_records
WHERE age IS NOT NULL AND NOT isnan(age) AND salary IS NOT NULL AND NOT isnan(salary)
  AND department IS NOT NULL AND education IS NOT NULL
  AND score IS NOT NULL AND NOT isnan(score) AND experience IS NOT NULL
