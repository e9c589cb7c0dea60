-- Per account: current transactions, pending ones, exact amount total and date span.
WITH
-- include: transaction_load_steps
SELECT account_id, count(*) AS transactions,
       count(*) FILTER (WHERE pending) AS pending_transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       min(date) AS first_date, max(date) AS last_date
FROM tx_versions
WHERE next_import_id IS NULL
GROUP BY account_id
