-- Budget rows against spend so far in the month of the ledger's last dated day, and its month-end pace.
WITH d AS (SELECT MAX(date) AS day FROM expenses),
p AS (SELECT day, CAST(date_trunc('month', day) AS DATE) AS start,
             CAST(day(last_day(day)) AS DOUBLE) AS days_in_month, CAST(day(day) AS DOUBLE) AS elapsed FROM d),
s AS (SELECT e.category, SUM(e.amount) AS spent FROM expenses e, p
      WHERE e.date >= p.start AND e.date <= p.day AND e.category IS NOT NULL GROUP BY e.category),
j AS (SELECT b.category, CAST(COALESCE(b.monthly_limit, 0) AS DECIMAL(18,2)) AS lim,
             CAST(COALESCE(s.spent, 0) AS DECIMAL(18,2)) AS spent
      FROM budgets b LEFT JOIN s ON s.category = b.category)
SELECT category, lim AS monthly_limit, spent AS spent_to_date,
       CAST(spent AS DOUBLE) * p.days_in_month / p.elapsed AS projected,
       CASE WHEN spent > lim THEN 'over'
            WHEN CAST(spent AS DOUBLE) * p.days_in_month / p.elapsed > CAST(lim AS DOUBLE) THEN 'on_pace_to_exceed'
            ELSE 'ok' END AS status
FROM j, p
