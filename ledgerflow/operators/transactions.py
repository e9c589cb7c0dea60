"""Normalisation and validation of delivered transaction records.

Records arrive either in a relational table (one row per record with the
feed's nested structs) or inside landed JSON array documents; both become a
frame ``(path, pos, <record fields>)``.  ``flatten`` turns each record into one
typed row of the transactions table; ``problems`` lists the load rules a record
breaks.  Both are narrow projections: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (COORDINATE, MONEY, category_path, fixed_point,
                                          iso_date, out_of_range, utc_wall_time)
from ledgerflow.functions.json_text import is_array_text, object_keys, raw_array
from ledgerflow.schemas import (DEFAULT_TEXT_LIMIT, LOCATION_FIELDS,
                                PAYMENT_META_FIELDS, TRANSACTION_COLUMNS, TRANSACTION_RECORD,
                                TRANSACTION_RECORD_FIELDS, TRANSACTION_TEXT_LIMITS)

# Keys that every record of a delivered document must have.
REQUIRED_KEYS = ("account_id", "transaction_id", "amount", "date", "iso_currency_code", "name",
                 "payment_channel", "pending", "transaction_type", "category", "category_id",
                 "location", "payment_meta")
NEVER_NULL = ("transaction_id", "account_id", "category", "location", "payment_meta")
NEVER_NULL_IF_GIVEN = ("personal_finance_category", "counterparties")


def records_from_bodies(files: DataFrame) -> DataFrame:
    """Records of transaction files whose records sit in their landed body.

    ``files`` holds readable files with ``path`` and ``body``; each array
    element becomes one row with its 0-based ``pos`` and the ``problems`` of its
    text.  A body that is an object counts as one record.
    """
    texts = F.when(is_array_text("body"), raw_array("body")).otherwise(F.array("body"))
    parsed = (files.where(F.col("body").isNotNull() & F.col("readable"))
              .select("path", F.posexplode(texts).alias("pos", "_text"))
              .withColumn("r", F.from_json("_text", TRANSACTION_RECORD)))
    return parsed.select("path", F.col("pos").cast("int").alias("pos"),
                         *[F.col("r")[f].alias(f) for f in TRANSACTION_RECORD_FIELDS],
                         F.coalesce(object_keys("_text"), F.array().cast("array<string>")).alias("_keys")
                         ).withColumn("problems", document_problems(F.col("_keys"))).drop("_keys")


def record_columns(records: DataFrame) -> DataFrame:
    """Keep ``path``, ``pos`` and the record fields of a records frame."""
    return records.select("path", F.col("pos").cast("int").alias("pos"),
                          *TRANSACTION_RECORD_FIELDS)


def flat_columns() -> list[Column]:
    """The 43 typed columns of the transactions table, from record fields."""
    loc, pm, pfc = F.col("location"), F.col("payment_meta"), F.col("personal_finance_category")
    typed = {
        "transaction_id": F.col("transaction_id"),
        "account_id": F.col("account_id"),
        "account_owner": F.col("account_owner"),
        "amount": fixed_point("amount", MONEY),
        "authorized_date": iso_date("authorized_date"),
        "authorized_datetime": utc_wall_time("authorized_datetime"),
        "date": iso_date("date"),
        "datetime": utc_wall_time("datetime"),
        "iso_currency_code": F.col("iso_currency_code"),
        "logo_url": F.col("logo_url"),
        "merchant_entity_id": F.col("merchant_entity_id"),
        "merchant_name": F.col("merchant_name"),
        "name": F.col("name"),
        "payment_channel": F.col("payment_channel"),
        "pending": F.col("pending"),
        "pending_transaction_id": F.col("pending_transaction_id"),
        "transaction_code": F.col("transaction_code"),
        "transaction_type": F.col("transaction_type"),
        "unofficial_currency_code": F.col("unofficial_currency_code"),
        "category": category_path("category"),
        "category_id": F.col("category_id"),
        "personal_finance_category_confidence_level": pfc["confidence_level"],
        "personal_finance_category_detailed": pfc["detailed"],
        "personal_finance_category_primary": pfc["primary"],
        "personal_finance_category_icon_url": F.col("personal_finance_category_icon_url"),
        "website": F.col("website"),
        "check_number": F.col("check_number"),
    }
    for f in LOCATION_FIELDS:
        typed[f"location_{f}"] = fixed_point(loc[f], COORDINATE) if f in ("lat", "lon") else loc[f]
    for f in PAYMENT_META_FIELDS:
        typed[f"payment_meta_{f}"] = pm[f]
    return [typed[c].alias(c) for c in TRANSACTION_COLUMNS]


def flatten(records: DataFrame, keep: tuple[str, ...] = ("path", "pos")) -> DataFrame:
    """One typed row per record: 43 table columns plus the ``keep`` columns."""
    return records.select(*flat_columns(), *keep)


def problems() -> Column:
    """The load rules a record breaks, as an array of reasons (empty when valid).

    Fatal nulls: transaction_id, account_id, category or any of its elements,
    location and payment_meta.  The amount must fit decimal(10,2) after half-up
    rounding.  Text columns must fit their limits in characters, the category
    measured after joining its path.
    """
    return _reasons([(F.col(k).isNull(), f"null:{k}") for k in NEVER_NULL] + _value_checks())


def document_problems(keys: Column) -> Column:
    """The load rules broken by a record of a JSON document with the top-level
    ``keys``: as ``problems``, and each of ``REQUIRED_KEYS`` must be there
    ('missing:<key>').  Two optional structures must not be null when given.  A
    value of another kind than the field's counts as null."""
    given = {k: F.array_contains(keys, k) for k in {*REQUIRED_KEYS, *NEVER_NULL, *NEVER_NULL_IF_GIVEN}}
    return _reasons([(~given[k], f"missing:{k}") for k in REQUIRED_KEYS]
                    + [(given[k] & F.col(k).isNull(), f"null:{k}") for k in NEVER_NULL + NEVER_NULL_IF_GIVEN]
                    + _value_checks())


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    # Nearly every record is valid, so the list is only put together where a check fails.
    found = F.filter(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]),
                     lambda r: r.isNotNull())
    return F.when(reduce(or_, [cond for cond, _ in checks]), found).otherwise(F.array().cast("array<string>"))


def _value_checks() -> list[tuple[Column, str]]:
    checks = [
        (F.coalesce(F.exists("category", lambda x: x.isNull()), F.lit(False)),
         "null:category_element"),
        (out_of_range("amount", MONEY), "range:amount"),
    ]
    flat = dict(zip(TRANSACTION_COLUMNS, flat_columns()))
    for name in TRANSACTION_COLUMNS:
        if name in ("amount", "location_lat", "location_lon", "pending", "date", "datetime",
                    "authorized_date", "authorized_datetime"):
            continue
        limit = TRANSACTION_TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT)
        checks.append((F.coalesce(F.char_length(flat[name]) > limit, F.lit(False)),
                       f"length:{name}"))
    return checks
