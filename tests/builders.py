"""Small landing listings and transaction records built by the tests.

All names, ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from ledgerflow.schemas import TRANSACTION_RECORD

RECORDS_SCHEMA = f"path string, pos int, {TRANSACTION_RECORD}"
LISTING_SCHEMA = "path string, modified_at timestamp, body string"


def txn(tid, amount=10.0, account="a1", **extra):
    """A valid transaction record with the required keys."""
    rec = {"transaction_id": tid, "account_id": account, "amount": amount, "date": "2024-06-01",
           "iso_currency_code": "CAD", "name": "CORNER CAFE", "payment_channel": "in store",
           "pending": False, "transaction_type": "place", "category": ["Food", "Cafe"],
           "category_id": "100", "location": {}, "payment_meta": {}}
    rec.update(extra)
    if rec.get("amount") is not None:
        rec["amount"] = float(rec["amount"])
    return rec


def when(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 12, 0, 0, tzinfo=dt.timezone.utc)


def tx_file(bank: str, day: int, hour: int = 0) -> str:
    return f"transactions_{bank}_202501{day:02d}{hour:02d}0000.json"


def listing(spark, files):
    """files: list of (path, modified_at, body)."""
    return spark.createDataFrame(files, LISTING_SCHEMA)


def records(spark, per_file):
    """per_file: {path: [record, ...]} -> records table rows."""
    rows = []
    for path, recs in per_file.items():
        for pos, rec in enumerate(recs):
            row = {k: None for k in _fields()}
            row.update(rec)
            row["path"], row["pos"] = path, pos
            rows.append(row)
    return spark.createDataFrame(rows, RECORDS_SCHEMA) if rows else spark.createDataFrame([], RECORDS_SCHEMA)


def _fields():
    from ledgerflow.schemas import TRANSACTION_RECORD_FIELDS
    return TRANSACTION_RECORD_FIELDS


def tx_landing(spark, deliveries):
    """deliveries: list of (path, [records]) landed in this order; records are
    stored relationally and the bodies left null."""
    files = [(p, when(i + 1), None) for i, (p, _) in enumerate(deliveries)]
    return listing(spark, files), records(spark, dict(deliveries))


def doc(obj) -> str:
    return json.dumps(obj)
