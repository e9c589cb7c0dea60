-- Counterparty sets of superseded transaction versions.
WITH
-- include: transaction_load_steps
, cps AS (
    SELECT transaction_id, import_id, pos, next_import_id, unnest(counterparties) AS cp,
           unnest(range(0, len(counterparties))) AS cp_pos
    FROM tx_versions
    WHERE next_import_id IS NOT NULL
)
SELECT transaction_id, cp.name AS name, cp.type AS type, cp.website AS website, cp.logo_url AS logo_url, cp.confidence_level AS confidence_level, cp.entity_id AS entity_id, cp.phone_number AS phone_number, import_id AS written_import_id, pos AS written_pos,
       CAST(cp_pos AS INTEGER) AS cp_pos, next_import_id AS file_import_id
FROM cps
