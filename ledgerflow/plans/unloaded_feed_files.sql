-- Per-connection feed files whose name is not among those landed before 2025-07-01 UTC.
WITH
-- include: landing_files
SELECT path FROM feed_named
WHERE feed NOT IN ('asset_report', 'categories')
  AND path NOT IN (SELECT path FROM feed_files WHERE modified_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
