-- Largest id plus one, or 1 for an empty ledger.
SELECT CAST(COALESCE(MAX(id), 0) + 1 AS BIGINT) AS next_id FROM expenses
