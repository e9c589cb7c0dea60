-- One row per counterparty of each delivered record, in list order.
WITH recs AS (SELECT DISTINCT ON (path, pos) * FROM txn_records),
cps AS (
    SELECT transaction_id, path, pos, unnest(counterparties) AS cp,
           unnest(range(0, len(counterparties))) AS cp_pos
    FROM recs
)
SELECT transaction_id, cp.name AS name, cp.type AS type, cp.website AS website, cp.logo_url AS logo_url,
       cp.confidence_level AS confidence_level, cp.entity_id AS entity_id, cp.phone_number AS phone_number,
       path, pos, CAST(cp_pos AS INTEGER) AS cp_pos
FROM cps
