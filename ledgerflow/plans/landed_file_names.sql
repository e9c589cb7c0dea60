-- Feed, bank and fetch time recovered from each landed feed file name.
WITH
-- include: landing_files
SELECT path, feed, bank_name, fetched_at FROM feed_named
