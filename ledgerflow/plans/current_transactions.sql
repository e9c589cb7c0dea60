-- The current transactions table: per transaction_id, the accepted record
-- latest in arrival order, stamped with its import id.
WITH
-- include: transaction_load_steps
SELECT transaction_id, account_id, account_owner, amount, authorized_date, authorized_datetime, date, datetime, iso_currency_code, logo_url, merchant_entity_id, merchant_name, name, payment_channel, pending, pending_transaction_id, transaction_code, transaction_type, unofficial_currency_code, category, category_id, personal_finance_category_confidence_level, personal_finance_category_detailed, personal_finance_category_primary, personal_finance_category_icon_url, location_address, location_city, location_region, location_postal_code, location_country, location_lat, location_lon, location_store_number, payment_meta_reference_number, payment_meta_ppd_id, payment_meta_payee, payment_meta_by_order_of, payment_meta_payer, payment_meta_payment_method, payment_meta_payment_processor, payment_meta_reason, website, check_number, import_id AS file_import_id
FROM tx_versions
WHERE next_import_id IS NULL
