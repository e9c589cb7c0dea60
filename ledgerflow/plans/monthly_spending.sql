-- Money out per account, month and spending category of current transactions.
WITH
-- include: transaction_load_steps
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
       personal_finance_category_primary AS category,
       CAST(sum(amount) AS DECIMAL(20,2)) AS spent, count(*) AS payments
FROM tx_versions
WHERE next_import_id IS NULL AND amount > 0
GROUP BY ALL
