-- Every rule broken by a record of a transaction file.
WITH
-- include: transaction_load_steps
SELECT DISTINCT path, pos, reason FROM tx_problems
