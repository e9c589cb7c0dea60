-- Per readable transaction file: record count and distinct accounts (a null
-- account counting as one value).
WITH
-- include: transaction_load_steps
, per_file AS (
    SELECT f.path, count(r.pos) AS records,
           count(DISTINCT CASE WHEN r.pos IS NOT NULL THEN coalesce(r.account_id, chr(0)) END) AS accounts
    FROM tx_files f LEFT JOIN tx_records r USING (path)
    WHERE f.readable
    GROUP BY f.path
)
SELECT path, 'Number of Transactions' AS Metric, records AS Count FROM per_file
UNION ALL
SELECT path, 'Number of Accounts' AS Metric, accounts AS Count FROM per_file
