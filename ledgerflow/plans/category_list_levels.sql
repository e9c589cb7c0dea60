-- Every category of every readable category list: id, group and the first
-- three path elements.  Assumes no repeated keys in the documents.
WITH
-- include: landing_files
, docs AS (
    SELECT DISTINCT ON (f.path) f.path, ff.body
    FROM feed_named f JOIN feed_files ff USING (path)
    WHERE f.feed = 'categories' AND f.readable AND ff.body IS NOT NULL
),
cats AS (
    SELECT path, unnest(range(0, CAST(json_array_length(body, '$.categories') AS BIGINT))) AS pos
    FROM docs
),
el AS (
    SELECT c.path, c.pos, json_extract(d.body, '$.categories[' || c.pos || ']') AS e
    FROM cats c JOIN docs d USING (path)
)
SELECT path, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.category_id') AS category_id,
       json_extract_string(e, '$.group') AS category_group,
       json_extract_string(e, '$.hierarchy[0]') AS hierarchy_level1,
       json_extract_string(e, '$.hierarchy[1]') AS hierarchy_level2,
       json_extract_string(e, '$.hierarchy[2]') AS hierarchy_level3
FROM el
