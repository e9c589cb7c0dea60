-- Every delivered record once, valid or not, flattened into the typed
-- columns of the transactions table, with its path and position.
WITH recs AS (SELECT DISTINCT ON (path, pos) * FROM txn_records)
SELECT transaction_id AS transaction_id,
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
       path, pos
FROM recs
