-- Per bank of the winning file: current transactions and distinct accounts.
WITH
-- include: transaction_load_steps
SELECT bank_name, count(*) AS transactions, count(DISTINCT account_id) AS accounts
FROM tx_versions
WHERE next_import_id IS NULL
GROUP BY bank_name
