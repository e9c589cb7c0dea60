-- Ledger rows of accepted transaction files.
WITH
-- include: transaction_load_steps
SELECT import_id, path AS file_name,
       'Transactions data for ' || bank_name || ' fetched at '
         || strftime(strptime(stamp, '%Y%m%d%H%M%S'), '%Y-%m-%d %H:%M:%S') AS description
FROM tx_ledger
