"""Load queries that write their tables, growing bucket counts and several logins at one bank."""

import datetime as dt
import json

import pytest
from ledgerflow.plans import stored as ST
from ledgerflow.plans import transactions as TX
from ledgerflow.store import Warehouse
from tests.builders import tx_file, tx_landing, txn


@pytest.mark.parametrize("load", [ST.transactions_load, ST.liabilities_load, ST.recurring_load,
                                  ST.asset_reports_load, ST.accounts_refresh, ST.categories_refresh])
def test_loading_again_changes_nothing(spark, data_dir, scratch, load):
    first = {str(r) for r in load(spark, f"{data_dir}/sf0.001", scratch).collect()}
    published = Warehouse(spark, scratch).last_run()
    assert first and published == 1
    assert {str(r) for r in load(spark, f"{data_dir}/sf0.001", scratch).collect()} == first


def test_a_table_that_outgrows_its_buckets_keeps_one_row_per_key(spark, scratch):
    names = [f"t{i}" for i in range(12)]
    first = (tx_file("B", 1), [txn(n, 1.0) for n in names])
    second = (tx_file("B", 2), [txn(n, 2.0) for n in names[:6]])
    third = (tx_file("B", 3), [txn("t0", 3.0)])
    warehouse = Warehouse(spark, scratch)
    TX.run_load(warehouse, *tx_landing(spark, [first]), rows_per_bucket=100)
    assert warehouse.bucket_count(TX.CURRENT_TABLE) == 1
    TX.run_load(warehouse, *tx_landing(spark, [first, second]), rows_per_bucket=3)
    count = warehouse.bucket_count(TX.CURRENT_TABLE)
    assert count > 1
    TX.run_load(warehouse, *tx_landing(spark, [first, second, third]), rows_per_bucket=100)
    assert warehouse.bucket_count(TX.CURRENT_TABLE) == count
    rewritten = spark.read.parquet(f"{scratch}/{TX.CURRENT_TABLE}").where("run = 3")
    assert rewritten.select("bucket").distinct().count() == 1
    found = {r.transaction_id: float(r.amount) for r in TX.stored_current(warehouse).collect()}
    assert found == dict.fromkeys(names, 1.0) | dict.fromkeys(names[:6], 2.0) | {"t0": 3.0}
    assert TX.stored_current(warehouse).count() == 12
    assert warehouse.read(TX.HISTORY_TABLE, "transaction_id string").count() == 7
