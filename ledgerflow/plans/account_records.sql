-- Every account record of every readable accounts document, balances lifted
-- and rounded half-up to cents; absent name, official_name, type or subtype
-- become ''.  Assumes no repeated keys in the documents.
WITH
-- include: landing_files
, docs AS (
    SELECT DISTINCT ON (f.path) f.path, f.bank_name, ff.body
    FROM feed_named f JOIN feed_files ff USING (path)
    WHERE f.feed = 'accounts' AND f.readable AND ff.body IS NOT NULL
),
idx AS (SELECT path, unnest(range(0, CAST(json_array_length(body) AS BIGINT))) AS pos FROM docs),
el AS (
    SELECT i.path, i.pos, d.bank_name, json_extract(d.body, '$[' || i.pos || ']') AS e
    FROM idx i JOIN docs d USING (path)
)
SELECT json_extract_string(e, '$.account_id') AS account_id, bank_name,
       TRY_CAST(CAST(json_extract(e, '$.balances.available') AS VARCHAR) AS DECIMAL(15,2)) AS available_balance,
       TRY_CAST(CAST(json_extract(e, '$.balances.current') AS VARCHAR) AS DECIMAL(15,2)) AS current_balance,
       TRY_CAST(CAST(json_extract(e, '$.balances.limit') AS VARCHAR) AS DECIMAL(15,2)) AS balance_limit,
       json_extract_string(e, '$.balances.iso_currency_code') AS iso_currency_code,
       json_extract_string(e, '$.balances.unofficial_currency_code') AS unofficial_currency_code,
       json_extract_string(e, '$.mask') AS mask,
       CASE WHEN json_exists(e, '$.name') THEN json_extract_string(e, '$.name') ELSE '' END AS name,
       CASE WHEN json_exists(e, '$.official_name') THEN json_extract_string(e, '$.official_name') ELSE '' END AS official_name,
       CASE WHEN json_exists(e, '$.type') THEN json_extract_string(e, '$.type') ELSE '' END AS type,
       CASE WHEN json_exists(e, '$.subtype') THEN json_extract_string(e, '$.subtype') ELSE '' END AS subtype,
       path, CAST(pos AS INTEGER) AS pos
FROM el
