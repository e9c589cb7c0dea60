-- Signed statement lines as enrichment requests in Canadian dollars.
SELECT CAST(transaction_id AS VARCHAR) AS id, payeee AS description, abs(amount) AS amount,
       'CAD' AS iso_currency_code,
       CASE WHEN amount < 0 THEN 'OUTFLOW' WHEN amount IS NOT NULL THEN 'INFLOW' END AS direction
FROM card_statement
