-- Exported statement lines with the amount as a half-up decimal when it is a
-- plain decimal number; other cells unchanged.
SELECT id, description,
       CASE WHEN regexp_full_match(amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
            THEN TRY_CAST(trim(amount) AS DECIMAL(10,2)) END AS amount,
       iso_currency_code, direction, city, region
FROM statement_export
