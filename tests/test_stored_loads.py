"""Stored, run-by-run loads of the snapshot feeds: several runs give the
tables of one run, and a replay changes nothing.  Documents are made up."""

import json

from ledgerflow.plans import assets as AS
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans import recurring as RC
from ledgerflow.plans import reports as RP
from ledgerflow.plans import stored as ST
from ledgerflow.plans import warehouse
from ledgerflow.store import Warehouse
from tests.builders import listing, when
from tests.test_document_feeds import credit, liab_file, rec_file, report, stream


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_liabilities_in_runs_equal_one_run(spark, scratch):
    docs = [(liab_file(1), when(1), json.dumps({"credit": [credit("c1", 1.0), credit("c2")]})),
            (liab_file(2), when(2), json.dumps({"credit": [credit("c1", 2.0, aprs=[])]})),
            (liab_file(3), when(3), json.dumps({"credit": [credit("c1", 3.0), credit("c2", 4.0)]}))]
    one = LI.load_liabilities(listing(spark, docs))
    wh = Warehouse(spark, scratch)
    for k in range(1, 4):
        ST.run_liabilities(wh, listing(spark, docs[:k]))
    ST.run_liabilities(wh, listing(spark, docs))
    cols = ["account_id", "last_payment_amount", "file_import_id"]
    assert rows(wh.read(ST.CREDIT, "account_id string"), *cols) == rows(one.current, *cols)
    hcols = ["account_id", "file_import_id", "written_import_id", "written_pos"]
    assert rows(wh.read(ST.CREDIT_HISTORY, "account_id string"), *hcols) == rows(one.history, *hcols)
    acols = ["account_id", "apr_pos", "file_import_id"]
    assert rows(wh.read(ST.APR, "account_id string"), *acols) == rows(one.aprs_current, *acols)
    ahcols = ["account_id", "written_import_id", "apr_pos", "file_import_id"]
    assert rows(wh.read(ST.APR_HISTORY, "account_id string"), *ahcols) == rows(one.aprs_history, *ahcols)


def test_recurring_in_runs_equal_one_run(spark, scratch):
    docs = [(rec_file(1), when(1), json.dumps({"inflow_streams": [stream("s1", ["t1"])], "outflow_streams": []})),
            (rec_file(2), when(2), json.dumps({"inflow_streams": [stream("s1", ["t2"]), stream("s2", ["t1", "t3"])],
                                               "outflow_streams": [stream("s1", ["t1"])]}))]
    one = RC.load_recurring(listing(spark, docs))
    wh = Warehouse(spark, scratch)
    ST.run_recurring(wh, listing(spark, docs[:1]))
    ST.run_recurring(wh, listing(spark, docs))
    ST.run_recurring(wh, listing(spark, docs))
    assert rows(wh.read(ST.STREAMS, "stream_id string"), "direction", "stream_id", "file_import_id") == \
        rows(one.stream_table, "direction", "stream_id", "file_import_id")
    assert rows(wh.read(ST.MEMBERS, "stream_id string"), "direction", "transaction_id", "stream_id") == \
        rows(one.members, "direction", "transaction_id", "stream_id")


def test_accounts_upsert_across_runs_keeps_creation_time(spark, scratch):
    a = {"account_id": "a1", "name": "N", "balances": {"current": 5.0}}
    docs = [("accounts_B_20250101000000.json", when(1), json.dumps([a])),
            ("accounts_B_20250201000000.json", when(2), json.dumps([dict(a, name=None)]))]
    wh = Warehouse(spark, scratch)
    ST.run_accounts(wh, listing(spark, docs[:1]))
    ST.run_accounts(wh, listing(spark, docs[1:]))
    row = wh.read(ST.ACCOUNTS, "account_id string").collect()[0]
    assert row["name"] is None
    assert str(row["created_at"]).startswith("2025-01-01") and str(row["updated_at"]).startswith("2025-02-01")


def test_asset_files_load_once_by_path(spark, scratch):
    docs = [("asset_report_20250101000000.json", when(1), report("r1", 1, 1.0)),
            ("asset_report_20250102000000.json", when(2), report("r2", 2, 2.0))]
    wh = Warehouse(spark, scratch)
    ST.run_assets(wh, listing(spark, docs[:1]))
    ST.run_assets(wh, listing(spark, docs))
    ST.run_assets(wh, listing(spark, docs))
    one = AS.load_assets(listing(spark, docs))
    assert wh.read("asset_historical_balance", "account_id string").count() == one.balance_table.count() == 2
    assert rows(wh.read("asset_account", "account_id string"), "account_id", "asset_report_id") == [("a1", "r1")]
    assert rows(wh.read("asset_report", "asset_report_id string"), "asset_report_id") == [("r1",), ("r2",)]


def test_a_purged_report_leaves_every_table_and_stays_away(spark, tmp_path):
    files = listing(spark, [("asset_report_20250101000000.json", when(1), report("r1", 1, 1.0)),
                            ("asset_report_20250102000000.json", when(2), report("r2", 2, 2.0))])
    files.write.parquet(f"{tmp_path}/feed_files.parquet")
    root = f"{tmp_path}/warehouse"
    left = {"asset_report": 1, "asset_item": 0, "asset_account": 0, "asset_transaction": 1, "asset_historical_balance": 1}
    found = warehouse.purge_asset_report(spark, str(tmp_path), root)
    assert {r.table_name: r.rows for r in found.collect()} == left
    wh = Warehouse(spark, root)
    ST.run_assets(wh, files)
    assert {name: wh.read(name, "asset_report_id string").count() for name in left} == left


def test_purge_covers_liabilities_stamped_with_the_import(spark, scratch):
    from ledgerflow.plans import transactions as TX
    docs = [(liab_file(1), when(1), json.dumps({"credit": [credit("c1", 1.0)]})),
            (liab_file(2), when(2), json.dumps({"credit": [credit("c1", 2.0), credit("c2")]}))]
    wh = Warehouse(spark, scratch)
    ST.run_liabilities(wh, listing(spark, docs))
    TX.purge_import_id(wh, 2)
    assert wh.read(ST.CREDIT, "account_id string").count() == 0
    assert wh.read(ST.APR, "account_id string").count() == 0
    assert wh.read(ST.CREDIT_HISTORY, "account_id string").count() == 0
    assert rows(wh.read(TX.LEDGER_TABLE, TX.LEDGER_SCHEMA), "import_id") == [(1,)]


def test_changed_rows_are_counted_and_shuffled_as_digests(spark, capsys):
    schema = "k string, a string, b string"
    before = spark.createDataFrame([("1", "x", None), ("2", "x", "y"), ("3", "x", "y"), ("3", "x", "y")], schema)
    after = spark.createDataFrame([("1", None, "x"), ("2", "x", "y"), ("3", "x", "y"), ("4", "x", "y")], schema)
    changes = RP.changed_rows(before, after, ["k"])
    changes.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key_value") == 1
    assert rows(changes, "key_value", "change") == [("1", "added"), ("1", "removed"), ("3", "removed"), ("4", "added")]
