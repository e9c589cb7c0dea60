-- Transaction files of the landing listing, each delivered record flattened
-- into the columns of the transactions table, the rules each record breaks,
-- the verdict on each file, the import ids of accepted files in (stamp, path)
-- order, and the accepted records with their arrival order.
tx_files AS (
    SELECT path,
           regexp_extract(path, '^transactions_(.+)_([0-9]{14})\.json$', 1) AS bank_name,
           regexp_extract(path, '^transactions_(.+)_([0-9]{14})\.json$', 2) AS stamp,
           min(modified_at) AS modified_at,
           bool_and(body IS NULL OR (regexp_matches(body, '^[ \t\r\n]*[\[{]')
                                     AND json_valid(body))) AS readable,
           bool_and(body IS NULL) AS records_elsewhere
    FROM feed_files
    WHERE regexp_full_match(path, '^transactions_(.+)_([0-9]{14})\.json$')
    GROUP BY path
),
tx_records AS (
    SELECT DISTINCT ON (r.path, r.pos) r.*
    FROM txn_records r SEMI JOIN tx_files f ON r.path = f.path
),
tx_flat AS (
    SELECT path, pos,
           transaction_id AS transaction_id,
           account_id AS account_id,
           account_owner AS account_owner,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(10,2)) AS amount,
           TRY_CAST(TRY_STRPTIME(authorized_date, '%Y-%m-%d') AS DATE) AS authorized_date,
           CAST(date_trunc('second', timezone('UTC', TRY_CAST(authorized_datetime AS TIMESTAMPTZ))) AS TIMESTAMP) AS authorized_datetime,
           TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS date,
           CAST(date_trunc('second', timezone('UTC', TRY_CAST(datetime AS TIMESTAMPTZ))) AS TIMESTAMP) AS datetime,
           iso_currency_code AS iso_currency_code,
           logo_url AS logo_url,
           merchant_entity_id AS merchant_entity_id,
           merchant_name AS merchant_name,
           name AS name,
           payment_channel AS payment_channel,
           pending AS pending,
           pending_transaction_id AS pending_transaction_id,
           transaction_code AS transaction_code,
           transaction_type AS transaction_type,
           unofficial_currency_code AS unofficial_currency_code,
           array_to_string(category, ', ') AS category,
           category_id AS category_id,
           personal_finance_category.confidence_level AS personal_finance_category_confidence_level,
           personal_finance_category.detailed AS personal_finance_category_detailed,
           personal_finance_category.primary AS personal_finance_category_primary,
           personal_finance_category_icon_url AS personal_finance_category_icon_url,
           location.address AS location_address,
           location.city AS location_city,
           location.region AS location_region,
           location.postal_code AS location_postal_code,
           location.country AS location_country,
           TRY_CAST(CAST(location.lat AS VARCHAR) AS DECIMAL(10,7)) AS location_lat,
           TRY_CAST(CAST(location.lon AS VARCHAR) AS DECIMAL(10,7)) AS location_lon,
           location.store_number AS location_store_number,
           payment_meta.reference_number AS payment_meta_reference_number,
           payment_meta.ppd_id AS payment_meta_ppd_id,
           payment_meta.payee AS payment_meta_payee,
           payment_meta.by_order_of AS payment_meta_by_order_of,
           payment_meta.payer AS payment_meta_payer,
           payment_meta.payment_method AS payment_meta_payment_method,
           payment_meta.payment_processor AS payment_meta_payment_processor,
           payment_meta.reason AS payment_meta_reason,
           website AS website,
           check_number AS check_number,
           counterparties,
           category AS category_raw, location AS location_raw,
           payment_meta AS payment_meta_raw, amount AS amount_raw
    FROM tx_records
),
tx_problems AS (
    SELECT path, pos, unnest(list_filter([
            CASE WHEN transaction_id IS NULL THEN 'null:transaction_id' END,
            CASE WHEN account_id IS NULL THEN 'null:account_id' END,
            CASE WHEN category_raw IS NULL THEN 'null:category' END,
            CASE WHEN len(list_filter(category_raw, lambda x: x IS NULL)) > 0 THEN 'null:category_element' END,
            CASE WHEN location_raw IS NULL THEN 'null:location' END,
            CASE WHEN payment_meta_raw IS NULL THEN 'null:payment_meta' END,
            CASE WHEN amount_raw IS NOT NULL AND amount IS NULL THEN 'range:amount' END,
            CASE WHEN length(transaction_id) > 255 THEN 'length:transaction_id' END,
            CASE WHEN length(account_id) > 255 THEN 'length:account_id' END,
            CASE WHEN length(account_owner) > 255 THEN 'length:account_owner' END,
            CASE WHEN length(iso_currency_code) > 10 THEN 'length:iso_currency_code' END,
            CASE WHEN length(logo_url) > 255 THEN 'length:logo_url' END,
            CASE WHEN length(merchant_entity_id) > 255 THEN 'length:merchant_entity_id' END,
            CASE WHEN length(merchant_name) > 255 THEN 'length:merchant_name' END,
            CASE WHEN length(name) > 255 THEN 'length:name' END,
            CASE WHEN length(payment_channel) > 50 THEN 'length:payment_channel' END,
            CASE WHEN length(pending_transaction_id) > 255 THEN 'length:pending_transaction_id' END,
            CASE WHEN length(transaction_code) > 255 THEN 'length:transaction_code' END,
            CASE WHEN length(transaction_type) > 50 THEN 'length:transaction_type' END,
            CASE WHEN length(unofficial_currency_code) > 10 THEN 'length:unofficial_currency_code' END,
            CASE WHEN length(category) > 255 THEN 'length:category' END,
            CASE WHEN length(category_id) > 255 THEN 'length:category_id' END,
            CASE WHEN length(personal_finance_category_confidence_level) > 50 THEN 'length:personal_finance_category_confidence_level' END,
            CASE WHEN length(personal_finance_category_detailed) > 255 THEN 'length:personal_finance_category_detailed' END,
            CASE WHEN length(personal_finance_category_primary) > 255 THEN 'length:personal_finance_category_primary' END,
            CASE WHEN length(personal_finance_category_icon_url) > 255 THEN 'length:personal_finance_category_icon_url' END,
            CASE WHEN length(location_address) > 255 THEN 'length:location_address' END,
            CASE WHEN length(location_city) > 255 THEN 'length:location_city' END,
            CASE WHEN length(location_region) > 50 THEN 'length:location_region' END,
            CASE WHEN length(location_postal_code) > 20 THEN 'length:location_postal_code' END,
            CASE WHEN length(location_country) > 50 THEN 'length:location_country' END,
            CASE WHEN length(location_store_number) > 50 THEN 'length:location_store_number' END,
            CASE WHEN length(payment_meta_reference_number) > 255 THEN 'length:payment_meta_reference_number' END,
            CASE WHEN length(payment_meta_ppd_id) > 255 THEN 'length:payment_meta_ppd_id' END,
            CASE WHEN length(payment_meta_payee) > 255 THEN 'length:payment_meta_payee' END,
            CASE WHEN length(payment_meta_by_order_of) > 255 THEN 'length:payment_meta_by_order_of' END,
            CASE WHEN length(payment_meta_payer) > 255 THEN 'length:payment_meta_payer' END,
            CASE WHEN length(payment_meta_payment_method) > 255 THEN 'length:payment_meta_payment_method' END,
            CASE WHEN length(payment_meta_payment_processor) > 255 THEN 'length:payment_meta_payment_processor' END,
            CASE WHEN length(payment_meta_reason) > 255 THEN 'length:payment_meta_reason' END,
            CASE WHEN length(website) > 255 THEN 'length:website' END,
            CASE WHEN length(check_number) > 255 THEN 'length:check_number' END
        ], lambda x: x IS NOT NULL)) AS reason
    FROM tx_flat
),
tx_verdicts AS (
    SELECT f.*,
           CASE WHEN NOT f.readable THEN 'unreadable'
                WHEN f.path IN (SELECT path FROM tx_problems) THEN 'rejected'
                ELSE 'accepted' END AS status
    FROM tx_files f
),
tx_ledger AS (
    SELECT path, bank_name, stamp, modified_at,
           row_number() OVER (ORDER BY stamp, path) AS import_id
    FROM tx_verdicts WHERE status = 'accepted'
),
tx_versions AS (
    SELECT t.*, l.import_id, l.bank_name,
           lead(l.import_id) OVER (PARTITION BY t.transaction_id ORDER BY l.import_id, t.pos) AS next_import_id
    FROM tx_flat t JOIN tx_ledger l USING (path)
)
