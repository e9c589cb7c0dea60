-- The five current transactions with the smallest ids.
WITH
-- include: transaction_load_steps
SELECT transaction_id, account_id, amount, date
FROM tx_versions
WHERE next_import_id IS NULL
ORDER BY transaction_id
LIMIT 5
