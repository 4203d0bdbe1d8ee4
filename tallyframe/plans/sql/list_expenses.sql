-- Every ledger row with the date and amount as display text.
SELECT id, strftime(date, '%Y-%m-%d') AS date, category, description,
       '$' || CAST(amount AS VARCHAR) AS amount
FROM expenses
