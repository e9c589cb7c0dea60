-- Per accepted file: records that are new, unchanged or changed relative to
-- the previous delivery of the same transaction.
WITH
-- include: transaction_load_steps
, compared AS (
    SELECT import_id,
           lag(struct_pack(transaction_id, account_id, account_owner, amount, authorized_date, authorized_datetime, date, datetime, iso_currency_code, logo_url, merchant_entity_id, merchant_name, name, payment_channel, pending, pending_transaction_id, transaction_code, transaction_type, unofficial_currency_code, category, category_id, personal_finance_category_confidence_level, personal_finance_category_detailed, personal_finance_category_primary, personal_finance_category_icon_url, location_address, location_city, location_region, location_postal_code, location_country, location_lat, location_lon, location_store_number, payment_meta_reference_number, payment_meta_ppd_id, payment_meta_payee, payment_meta_by_order_of, payment_meta_payer, payment_meta_payment_method, payment_meta_payment_processor, payment_meta_reason, website, check_number)) OVER w AS prev,
           struct_pack(transaction_id, account_id, account_owner, amount, authorized_date, authorized_datetime, date, datetime, iso_currency_code, logo_url, merchant_entity_id, merchant_name, name, payment_channel, pending, pending_transaction_id, transaction_code, transaction_type, unofficial_currency_code, category, category_id, personal_finance_category_confidence_level, personal_finance_category_detailed, personal_finance_category_primary, personal_finance_category_icon_url, location_address, location_city, location_region, location_postal_code, location_country, location_lat, location_lon, location_store_number, payment_meta_reference_number, payment_meta_ppd_id, payment_meta_payee, payment_meta_by_order_of, payment_meta_payer, payment_meta_payment_method, payment_meta_payment_processor, payment_meta_reason, website, check_number) AS here,
           row_number() OVER w AS rn
    FROM tx_versions
    WINDOW w AS (PARTITION BY transaction_id ORDER BY import_id, pos)
),
counts AS (
    SELECT import_id,
           count(*) FILTER (WHERE rn = 1) AS new_records,
           count(*) FILTER (WHERE rn > 1 AND prev IS NOT DISTINCT FROM here) AS unchanged_records,
           count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM here) AS changed_records
    FROM compared GROUP BY import_id
)
SELECT l.path, l.import_id, coalesce(c.new_records, 0) AS new_records,
       coalesce(c.unchanged_records, 0) AS unchanged_records,
       coalesce(c.changed_records, 0) AS changed_records
FROM tx_ledger l LEFT JOIN counts c USING (import_id)
