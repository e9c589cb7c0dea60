-- Current transactions dated within the 1825 days up to 2025-12-31, both ends included.
WITH
-- include: transaction_load_steps
SELECT transaction_id, account_id, date, amount
FROM tx_versions
WHERE next_import_id IS NULL
  AND date BETWEEN DATE '2025-12-31' - INTERVAL 1825 DAY AND DATE '2025-12-31'
