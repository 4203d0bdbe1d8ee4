-- Text staff gaps filled with the most frequent value, ties to the smallest.
WITH d AS (SELECT department AS v FROM staff_records WHERE department IS NOT NULL
           GROUP BY department ORDER BY COUNT(*) DESC, department ASC LIMIT 1),
e AS (SELECT education AS v FROM staff_records WHERE education IS NOT NULL
      GROUP BY education ORDER BY COUNT(*) DESC, education ASC LIMIT 1)
SELECT row_no, COALESCE(department, (SELECT v FROM d)) AS department,
       COALESCE(education, (SELECT v FROM e)) AS education
FROM staff_records
