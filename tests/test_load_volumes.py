"""Loads leave wide rows where they are when the files or keys they are matched with are
few.  Records are made up."""

import pytest

from ledgerflow.plans import transactions as TX
from ledgerflow.store import Warehouse
from tests.builders import tx_file, tx_landing, txn


@pytest.fixture
def no_automatic_broadcast(spark):
    """Small test tables would otherwise be sent to every task whatever the plan says."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_load_keeps_its_versions_as_column_files(spark):
    load = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 1), [txn("t1")]), (tx_file("B", 2), [txn("t1", 20.0)])]))
    expected = sorted((r.transaction_id, r.amount, r.file_import_id) for r in load.current.collect())
    load.materialize()
    assert "FileScan parquet" in plan(load.versions)
    assert sorted((r.transaction_id, r.amount, r.file_import_id) for r in load.current.collect()) == expected
    assert load.history.count() == 1


def test_records_are_not_shuffled_by_file(spark, no_automatic_broadcast):
    load = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 1), [txn("t1"), txn("t2")])]))
    assert "BroadcastHashJoin [path" in plan(load.versions) and "SortMergeJoin [path" not in plan(load.versions.select("transaction_id"))


def test_verdicts_are_computed_once_per_load(spark):
    load = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 1), [txn("t1")]), (tx_file("B", 2), [txn(None)])]))
    load.materialize()
    assert "Join" not in plan(load.rejected)
    assert [(r.path, r.reason) for r in load.rejected.collect()] == [(tx_file("B", 2), "bad_record")]


def test_a_small_further_run_does_not_shuffle_stored_rows(spark, scratch, no_automatic_broadcast):
    first = [(tx_file("B", 1), [txn("t1", counterparties=[{"name": "C"}]), txn("t2")])]
    wh = Warehouse(spark, scratch)
    TX.run_load(wh, *tx_landing(spark, first))
    batch = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 2), [txn("t1", 20.0)])]), start=2)
    tables = TX.stored_tables(wh, batch)
    for name, rows in ((t, spec[0]) for t, spec in tables.items()):
        assert "SortMergeJoin" not in plan(rows), name
    assert sorted((r.transaction_id, r.amount) for r in tables[TX.CURRENT_TABLE][0].collect()) == [("t1", 20), ("t2", 10)]
    assert [(r.name, r.file_import_id) for r in tables[TX.CP_HISTORY_TABLE][0].collect()] == [("C", 2)]


def test_records_of_loaded_files_are_left_out_before_they_are_checked(spark, monkeypatch):
    checked, delivered = [], TX.delivered_records
    monkeypatch.setattr(TX, "delivered_records", lambda files, records: checked.append(records) or delivered(files, records))
    known = spark.createDataFrame([(tx_file("B", 1),)], "path string")
    load = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 1), [txn("t1")]), (tx_file("B", 2), [txn("t2")])]), known_files=known)
    assert [r.transaction_id for r in checked[0].collect()] == ["t2"]
    assert [r.transaction_id for r in load.current.collect()] == ["t2"]
