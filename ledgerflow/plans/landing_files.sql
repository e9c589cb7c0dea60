-- Landed feed files: distinct paths matching a feed's name pattern, with the
-- feed, the bank between feed prefix and stamp, the stamp as UTC, and whether
-- the body is exactly one JSON array or object (a null body counts as readable).
landed AS (
    SELECT path,
           CASE
             WHEN regexp_full_match(path, 'transactions_(.+)_([0-9]{14})\.json') THEN 'transactions'
             WHEN regexp_full_match(path, 'accounts_(.+)_([0-9]{14})\.json') THEN 'accounts'
             WHEN regexp_full_match(path, 'liabilities_(.+)_([0-9]{14})\.json') THEN 'liabilities'
             WHEN regexp_full_match(path, 'recurring_transactions_(.+)_([0-9]{14})\.json') THEN 'recurring_transactions'
             WHEN regexp_full_match(path, 'investments_holdings_(.+)_([0-9]{14})\.json') THEN 'investments_holdings'
             WHEN regexp_full_match(path, 'asset_report_([0-9]{14})\.json') THEN 'asset_report'
             WHEN regexp_full_match(path, 'categories_([0-9]{14})\.json') THEN 'categories'
           END AS feed,
           bool_and(body IS NULL OR (regexp_matches(body, '^[ \t\r\n]*[\[{]') AND json_valid(body))) AS readable,
           min(modified_at) AS modified_at
    FROM feed_files
    GROUP BY path
),
feed_named AS (
    SELECT path, feed, readable, modified_at,
           CASE WHEN feed IN ('asset_report', 'categories') THEN NULL
                ELSE regexp_extract(path, '^' || feed || '_(.+)_([0-9]{14})\.json$', 1) END AS bank_name,
           CAST(timezone('UTC', strptime(regexp_extract(path, '_([0-9]{14})\.json$', 1), '%Y%m%d%H%M%S')) AS TIMESTAMPTZ) AS fetched_at
    FROM landed
    WHERE feed IS NOT NULL
)
