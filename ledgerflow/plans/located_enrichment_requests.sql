-- Exported lines with a plain amount and an exact direction as requests; a
-- location only when both city and region are present.
WITH typed AS (
-- include: typed_statement_export
)
SELECT id, description, abs(amount) AS amount, iso_currency_code, direction,
       CASE WHEN city IS NOT NULL AND region IS NOT NULL THEN city END AS location_city,
       CASE WHEN city IS NOT NULL AND region IS NOT NULL THEN region END AS location_region
FROM typed
WHERE direction IN ('INFLOW', 'OUTFLOW') AND amount IS NOT NULL
