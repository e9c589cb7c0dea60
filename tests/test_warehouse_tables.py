"""Loading all feeds into one warehouse, reading its tables by name and auditing them.
Ids, names and amounts are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import accounts, crossfeed, liabilities
from ledgerflow.plans import stored as ST
from ledgerflow.plans import transactions as TX
from ledgerflow.plans import warehouse as W
from ledgerflow.store import Warehouse
from tests.builders import listing, records, tx_file, tx_landing, txn, when
from tests.test_document_feeds import credit, liab_file, rec_file, report, stream


@pytest.fixture(scope="module")
def landed(spark):
    cats = {"categories": [{"category_id": "1", "group": "g", "hierarchy": ["A"]}]}
    files = [(tx_file("B", 1), when(1), None), (liab_file(1), when(1), json.dumps({"credit": [credit("c1")]})),
             (rec_file(1), when(1), json.dumps({"inflow_streams": [stream("s1", ["t1"])], "outflow_streams": []})),
             ("asset_report_20250101000000.json", when(1), report("r1", 1, 1.0)),
             ("accounts_B_20250101000000.json", when(1), json.dumps([{"account_id": "a1", "balances": {}}])),
             ("accounts_B_20250102000000.json", when(2), json.dumps({"account_id": "a1", "balances": {}})),
             ("categories_20250101000000.json", when(1), json.dumps(cats))]
    return listing(spark, files), records(spark, {tx_file("B", 1): [txn("t2"), txn("t1")]})


def counts(tables):
    return {r.table_name: r.rows for r in W.row_counts(tables).collect()}


def test_a_failed_load_leaves_the_other_feeds_stored(spark, scratch, landed):
    def fail(*_):
        raise OSError("no room")

    store = Warehouse(spark, scratch)
    status = {r.feed: r for r in W.run_loads(store, *landed, {**W.LOADS, liabilities.FEED: fail}).collect()}
    assert [feed for feed, r in status.items() if not r.loaded] == [liabilities.FEED]
    assert status[liabilities.FEED].error == "OSError: no room"
    first = counts(W.stored_tables(store))
    assert first["credit"] == first["credit_apr"] == 0 and first["transactions"] == 2 and first["ledger"] == 2
    W.run_loads(store, *landed)
    second = counts(W.stored_tables(store))
    assert second == first | {"credit": 1, "credit_apr": 1, "ledger": 3}

    assert set(W.create_views(store)) == set(second)
    assert spark.sql("SELECT t.transaction_id FROM transactions t JOIN stream_members m USING (transaction_id)").count() == 1
    assert [r.transaction_id for r in W.preview(store, "transactions", 1).collect()] == ["t1"]

    assert crossfeed.audit_warehouse(store).count() == 0
    current = store.read(TX.CURRENT_TABLE, "transaction_id string").where("transaction_id = 't1'")
    current.unionByName(current.withColumn("transaction_id", F.lit("t9"))).drop("bucket").withColumn("bucket", F.lit(0)).write.mode(
        "append").partitionBy("bucket").parquet(f"{scratch}/{TX.CURRENT_TABLE}/run=1")
    found = [(r.table_name, r.check, r.key_value, r.rows) for r in crossfeed.audit_warehouse(store).collect()]
    assert found == [("transactions", "duplicate", "t1", 2)]


def test_an_accounts_document_that_is_no_array_counts_as_rejected(spark, tmp_path, landed):
    files, recs = landed
    files.write.parquet(f"{tmp_path}/feed_files.parquet")
    recs.write.parquet(f"{tmp_path}/txn_records.parquet")
    found = {r.feed: tuple(r)[1:] for r in crossfeed.ledger_status_report(spark, str(tmp_path)).collect()}
    assert found[accounts.ACCOUNTS] == (2, 0, 1, 1, 0)
    assert found["liabilities"] == (1, 0, 0, 1, 0) and found["investments_holdings"] == (0, 0, 0, 0, 0)


def test_tables_as_of_an_import_equal_a_load_that_stopped_there(spark, tmp_path):
    deliveries = [(tx_file("B", 1), [txn("t1", 1), txn("t2", 2), txn("t1", 3, counterparties=[{"name": "x"}])]),
                  (tx_file("B", 2), [txn("t1", 4, counterparties=[{"name": "y"}, {"name": "z"}])]),
                  (tx_file("B", 3), [txn("t3", 5), txn("t2", 6)]), (tx_file("B", 4), [txn("t1", 7)])]
    snapshots = [[credit("c1", 1.0), credit("c2")], [credit("c1", 2.0, aprs=[])], [credit("c2", 3.0), credit("c1", 4.0)]]
    credits = listing(spark, [(liab_file(d), when(d), json.dumps({"credit": c})) for d, c in enumerate(snapshots, 1)])
    files, recs = tx_landing(spark, deliveries)
    store = Warehouse(spark, f"{tmp_path}/all")
    TX.run_load(store, files.limit(2), recs)  # two runs: rows are archived within a run and between runs
    TX.run_load(store, files, recs)
    ST.run_liabilities(store, credits)
    for stop in (1, 3):
        part = TX.load_transactions(files.where(F.col("path") <= tx_file("B", stop)), recs)
        for name, expected in (("transactions", part.current), ("counterparties", part.counterparties_current)):
            assert same(W.as_of(store, name, stop), expected)
    for stop in (1, 2):
        part = liabilities.load_liabilities(credits.where(F.col("path") <= liab_file(stop)), start=5)
        for name, expected in (("credit", part.current), ("credit_apr", part.aprs_current)):
            assert same(W.as_of(store, name, 4 + stop), expected)
    with pytest.raises(ValueError):
        W.as_of(store, "accounts", 1)


def same(found, expected):
    found, expected = (sorted(map(str, df.select(*expected.columns).collect())) for df in (found, expected))
    assert found
    return found == expected
