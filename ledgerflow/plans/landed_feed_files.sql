-- Every landed feed file with its feed and whether it is readable.
WITH
-- include: landing_files
SELECT path, feed, readable FROM feed_named
