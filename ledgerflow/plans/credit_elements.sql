-- Every credit element of every readable liabilities document, money
-- half-up to cents and dates parsed.  Assumes no repeated keys in the documents.
WITH
-- include: landing_files
, docs AS (
    SELECT DISTINCT ON (f.path) f.path, ff.body
    FROM feed_named f JOIN feed_files ff USING (path)
    WHERE f.feed = 'liabilities' AND f.readable AND ff.body IS NOT NULL
),
idx AS (SELECT path, unnest(range(0, CAST(coalesce(json_array_length(body, '$.credit'), 0) AS BIGINT))) AS pos FROM docs),
el AS (
    SELECT i.path, i.pos, json_extract(d.body, '$.credit[' || i.pos || ']') AS e
    FROM idx i JOIN docs d USING (path)
)
SELECT json_extract_string(e, '$.account_id') AS account_id,
       CAST(json_extract(e, '$.is_overdue') AS BOOLEAN) AS is_overdue,
       TRY_CAST(CAST(json_extract(e, '$.last_payment_amount') AS VARCHAR) AS DECIMAL(10,2)) AS last_payment_amount,
       TRY_CAST(json_extract_string(e, '$.last_payment_date') AS DATE) AS last_payment_date,
       TRY_CAST(json_extract_string(e, '$.last_statement_issue_date') AS DATE) AS last_statement_issue_date,
       TRY_CAST(CAST(json_extract(e, '$.last_statement_balance') AS VARCHAR) AS DECIMAL(10,2)) AS last_statement_balance,
       TRY_CAST(CAST(json_extract(e, '$.minimum_payment_amount') AS VARCHAR) AS DECIMAL(10,2)) AS minimum_payment_amount,
       TRY_CAST(json_extract_string(e, '$.next_payment_due_date') AS DATE) AS next_payment_due_date,
       path, CAST(pos AS INTEGER) AS pos
FROM el
