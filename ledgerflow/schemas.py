"""Schemas of the delivered records and of the typed tables.

Input schemas are DDL strings for ``from_json``.  Numbers are read as doubles
and converted to fixed point afterwards, so that a value with too many decimals
is rounded half-up and one beyond the column's range is detected instead of
silently becoming null.  Dates and datetimes are read as text and parsed.
"""

from __future__ import annotations

COUNTERPARTY_FIELDS = ("name", "type", "website", "logo_url", "confidence_level",
                       "entity_id", "phone_number")
LOCATION_FIELDS = ("address", "city", "region", "postal_code", "country", "lat", "lon",
                   "store_number")
PAYMENT_META_FIELDS = ("reference_number", "ppd_id", "payee", "by_order_of", "payer",
                       "payment_method", "payment_processor", "reason")

# One delivered transaction record, as a bank feed sends it.
TRANSACTION_RECORD = (
    "transaction_id string, account_id string, account_owner string, amount double, "
    "iso_currency_code string, unofficial_currency_code string, date string, datetime string, "
    "authorized_date string, authorized_datetime string, name string, merchant_name string, "
    "merchant_entity_id string, logo_url string, website string, payment_channel string, "
    "pending boolean, pending_transaction_id string, transaction_code string, "
    "transaction_type string, check_number string, category array<string>, category_id string, "
    "personal_finance_category_icon_url string, "
    "personal_finance_category struct<`primary`:string, detailed:string, confidence_level:string>, "
    "location struct<address:string, city:string, region:string, postal_code:string, "
    "country:string, lat:double, lon:double, store_number:string>, "
    "payment_meta struct<reference_number:string, ppd_id:string, payee:string, by_order_of:string, "
    "payer:string, payment_method:string, payment_processor:string, reason:string>, "
    "counterparties array<struct<name:string, type:string, website:string, logo_url:string, "
    "confidence_level:string, entity_id:string, phone_number:string>>")

TRANSACTION_RECORD_FIELDS = (
    "transaction_id", "account_id", "account_owner", "amount", "iso_currency_code",
    "unofficial_currency_code", "date", "datetime", "authorized_date", "authorized_datetime",
    "name", "merchant_name", "merchant_entity_id", "logo_url", "website", "payment_channel",
    "pending", "pending_transaction_id", "transaction_code", "transaction_type",
    "check_number", "category", "category_id", "personal_finance_category_icon_url",
    "personal_finance_category", "location", "payment_meta", "counterparties")

# Columns of the current transactions table, in table order.
TRANSACTION_COLUMNS = (
    "transaction_id", "account_id", "account_owner", "amount", "authorized_date",
    "authorized_datetime", "date", "datetime", "iso_currency_code", "logo_url",
    "merchant_entity_id", "merchant_name", "name", "payment_channel", "pending",
    "pending_transaction_id", "transaction_code", "transaction_type", "unofficial_currency_code",
    "category", "category_id", "personal_finance_category_confidence_level",
    "personal_finance_category_detailed", "personal_finance_category_primary",
    "personal_finance_category_icon_url", "location_address", "location_city",
    "location_region", "location_postal_code", "location_country", "location_lat",
    "location_lon", "location_store_number", "payment_meta_reference_number",
    "payment_meta_ppd_id", "payment_meta_payee", "payment_meta_by_order_of",
    "payment_meta_payer", "payment_meta_payment_method", "payment_meta_payment_processor",
    "payment_meta_reason", "website", "check_number")

# Character limits of the text columns of the transactions table; every other
# text column holds at most 255 characters.
TRANSACTION_TEXT_LIMITS = {
    "iso_currency_code": 10, "unofficial_currency_code": 10,
    "location_postal_code": 20,
    "payment_channel": 50, "transaction_type": 50, "location_region": 50,
    "location_country": 50, "location_store_number": 50,
    "personal_finance_category_confidence_level": 50,
}
DEFAULT_TEXT_LIMIT = 255
