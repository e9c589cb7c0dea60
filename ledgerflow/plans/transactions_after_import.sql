-- The current table as it stood after import k = max(1, floor(accepted files / 2)).
WITH
-- include: transaction_load_steps
, k AS (SELECT greatest(1, CAST(floor(count(*) / 2) AS BIGINT)) AS k FROM tx_ledger),
ranked AS (
    SELECT v.*, row_number() OVER (PARTITION BY transaction_id ORDER BY import_id DESC, pos DESC) AS rn
    FROM tx_versions v, k
    WHERE v.import_id <= k.k
)
SELECT transaction_id, account_id, amount, pending, import_id AS file_import_id
FROM ranked WHERE rn = 1
