-- Landed feed files whose body is not exactly one JSON array or object.
WITH
-- include: landing_files
SELECT path, feed FROM feed_named WHERE NOT readable
