-- Per transaction: delivered versions, first and current import, and whether
-- amount or pending changed between consecutive versions.
WITH
-- include: transaction_load_steps
, ordered AS (
    SELECT transaction_id, import_id, pos, amount, pending,
           lag(amount) OVER w AS prev_amount, lag(pending) OVER w AS prev_pending,
           row_number() OVER w AS rn
    FROM tx_versions
    WINDOW w AS (PARTITION BY transaction_id ORDER BY import_id, pos)
)
SELECT transaction_id, count(*) AS versions, min(import_id) AS first_import_id,
       max(import_id) AS current_import_id,
       bool_or(rn > 1 AND (amount IS DISTINCT FROM prev_amount
                           OR pending IS DISTINCT FROM prev_pending)) AS changed
FROM ordered
GROUP BY transaction_id
