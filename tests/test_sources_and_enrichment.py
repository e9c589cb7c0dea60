"""Remote sources, batched enrichment, landing layout and statement files."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerflow.functions.sequence import with_sequence
from ledgerflow.operators import enrich as E
from ledgerflow.plans import accounts
from ledgerflow.sources import landing as S
from ledgerflow.sources.statements import read_statement_csv
from tests.builders import listing, when


def test_request_direction_and_location_rules(spark):
    lines = spark.createDataFrame([(1, "a", Decimal("-5")), (2, "b", Decimal("0")), (3, "c", Decimal("5"))],
                                  "transaction_id bigint, payeee string, amount decimal(10,2)")
    got = sorted((r.id, r.amount, r.direction) for r in E.signed_requests(lines).collect())
    assert got == [("1", Decimal("5.00"), "OUTFLOW"), ("2", Decimal("0.00"), "INFLOW"),
                   ("3", Decimal("5.00"), "INFLOW")]
    exported = spark.createDataFrame(
        [("x", "d", Decimal("-1.5"), "CAD", "OUTFLOW", "Halifax", None),
         ("y", "d", Decimal("2"), "CAD", "INFLOW", "Halifax", "NS"),
         ("z", "d", Decimal("2"), "CAD", "inflow", "Halifax", "NS")],
        "id string, description string, amount decimal(10,2), iso_currency_code string, "
        "direction string, city string, region string")
    got = sorted((r.id, r.amount, r.location_city) for r in E.located_requests(exported).collect())
    assert got == [("x", Decimal("1.50"), None), ("y", Decimal("2.00"), "Halifax")]


def test_sequence_matches_a_sort(spark):
    import random
    rnd = random.Random(3)
    keys = [(f"{rnd.randint(0, 10**6):07d}", f"p{i}") for i in range(3000)]
    df = spark.createDataFrame(keys, "stamp string, path string").repartition(7)
    got = {r.path: r.import_id for r in with_sequence(df, ["stamp", "path"], "import_id", 5).collect()}
    expected = {p: i + 5 for i, (_, p) in enumerate(sorted(keys))}
    assert got == expected


def test_readability_rules(spark):
    bodies = ['[]', ' {"a": 1} ', '[{"a": 1, "a": 2}]', '[1] [2]', '[1', '5', '{"a": 1} x', '']
    files = [(f"accounts_B_2025010{i}000000.json", when(1), b) for i, b in enumerate(bodies)]
    files.append(("transactions_B_20250109000000.json", when(1), None))
    files.append(("notes_00.txt", when(1), "x"))
    got = {r.path[-19:-5]: r.readable for r in S.landing_scan(listing(spark, files)).collect()}
    assert [got[f"2025010{i}000000"] for i in range(len(bodies))] == [
        True, True, True, False, False, False, False, False]
    assert got["20250109000000"] is True and len(got) == len(bodies) + 1


def test_file_meta_from_names(spark):
    names = ["recurring_transactions_Big_Bank_20240101000000.json", "asset_report_20240102030405.json",
             "transactions_Café Été_20240101000000.json", "transactions_X_2024010100000.json"]
    out = {r.path: r for r in S.landing_file_meta(listing(spark, [(n, when(1), None) for n in names])).collect()}
    assert out[names[0]].feed == "recurring_transactions" and out[names[0]].bank_name == "Big_Bank"
    assert out[names[1]].bank_name is None
    assert out[names[1]].fetched_at == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert out[names[2]].bank_name == "Café Été" and names[3] not in out


def test_landing_round_trip(spark, scratch):
    from tests.builders import records, txn
    path = "transactions_Big Bank_20250101000000.json"
    recs = records(spark, {path: [txn("t1", 1.5), txn("t2", None), txn("t1", 3.0)]})
    S.write_landing(recs, f"{scratch}/landing")
    docs = S.read_landing_layout(spark, f"{scratch}/landing").collect()
    assert len(docs) == 1 and docs[0].bank_name == "Big Bank" and docs[0].stamp == "20250101000000"
    body = json.loads(docs[0].body)
    assert [r["transaction_id"] for r in body] == ["t1", "t2", "t1"]
    assert "amount" in body[1] and body[1]["amount"] is None
    listed = S.read_landing_dir(spark, f"{scratch}/landing", glob="*.txt").collect()
    assert listed[0].path.startswith("feed=transactions/bank=Big Bank/fetched=20250101000000/")


def test_landed_documents_keep_record_order_and_drop_copies(spark, scratch):
    from tests.builders import records, txn
    sent = {f"transactions_Bank {b}_202501{d:02}000000.json": [txn(f"{b}-{d}-{i}", 1.0) for i in range(40)]
            for b in "AB" for d in range(1, 13)}
    recs = records(spark, sent)
    S.write_landing(recs.unionByName(recs), f"{scratch}/landing")
    docs = S.read_landing_layout(spark, f"{scratch}/landing").collect()
    got = {f"transactions_{d.bank_name}_{d.stamp}.json": [r["transaction_id"] for r in json.loads(d.body)] for d in docs}
    assert len(docs) == len(sent)
    assert got == {path: [f"{path[18]}-{int(path[26:28])}-{i}" for i in range(40)] for path in sent}


def test_statement_csv_fixed_schema(spark, scratch):
    # A made-up export with blank and unparsable cells.
    text = ("id,description,amount,iso_currency_code,direction,city,region\n"
            "a, Cafe ,2.675,CAD,OUTFLOW,Halifax,\n"
            "b,,n/a,CAD,inflow, ,NS\n")
    with open(f"{scratch}/export.csv", "w") as fh:
        fh.write(text)
    got = sorted(tuple(r) for r in read_statement_csv(spark, f"{scratch}/export.csv").collect())
    assert got == [("a", " Cafe ", Decimal("2.68"), "CAD", "OUTFLOW", "Halifax", None),
                   ("b", None, None, "CAD", "inflow", " ", "NS")]
