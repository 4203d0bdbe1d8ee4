-- Missing count and percentage per ledger column.
WITH c AS (SELECT COUNT(*) AS n, COUNT(*) - COUNT(id) AS m1, COUNT(*) - COUNT(date) AS m2, COUNT(*) - COUNT(category) AS m3,
                  COUNT(*) - COUNT(description) AS m4, COUNT(*) - COUNT(amount) AS m5 FROM expenses),
v AS (SELECT * FROM (VALUES (1, 'id'), (2, 'date'), (3, 'category'), (4, 'description'), (5, 'amount')) t(p, col))
SELECT CAST(p AS INTEGER) AS position, col AS "column", CAST(m AS BIGINT) AS missing,
       CASE WHEN n > 0 THEN round_even(CAST(m AS DOUBLE) / n * 100 * 100, 0) / 100 ELSE 0.0 END + 0.0 AS missing_pct
FROM c, v, LATERAL (SELECT CASE p WHEN 1 THEN m1 WHEN 2 THEN m2 WHEN 3 THEN m3 WHEN 4 THEN m4 ELSE m5 END AS m)
