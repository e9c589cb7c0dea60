"""Stream ingestion against the batch load, chain resolution against a
direct walk, and plan shape checks."""

import contextlib
import io
import random

from pyspark.sql import functions as F

from ledgerflow.plans import reports as RP
from ledgerflow.plans import transactions as TX
from ledgerflow.schemas import TRANSACTION_RECORD
from ledgerflow.streaming import ingest
from tests.compare import diff


def test_all_feeds_ledger_registers_each_file_once(spark, data_dir, scratch):
    from ledgerflow.plans import liabilities as LI
    from ledgerflow.plans import recurring as RC
    from ledgerflow.plans import stored as ST
    from ledgerflow.store import Warehouse
    tables = f"{data_dir}/sf0.001"
    out = ingest.all_feeds_stream(spark, tables, root=scratch, restarts=1).collect()
    assert len(out) == len({r.file_name for r in out})
    assert sorted(r.import_id for r in out) == list(range(1, len(out) + 1))
    assert {r.feed for r in out} <= {"transactions", "liabilities", "recurring_transactions"}
    wh = Warehouse(spark, f"{scratch}/warehouse")
    listing = spark.read.parquet(f"{tables}/feed_files.parquet")
    ids = {r.import_id: r.feed for r in out}
    credit = wh.read(ST.CREDIT, "account_id string").collect()
    assert {r.account_id for r in credit} == {
        r.account_id for r in LI.load_liabilities(listing).current.collect()}
    assert all(ids[r.file_import_id] == "liabilities" for r in credit)
    streams = wh.read(ST.STREAMS, "stream_id string").collect()
    assert {(r.direction, r.stream_id) for r in streams} == {
        (r.direction, r.stream_id) for r in RC.load_recurring(listing).stream_table.collect()}
    assert all(ids[r.file_import_id] == "recurring_transactions" for r in streams)


def test_a_listing_kept_as_a_folder_of_files_is_streamed(spark, scratch):
    body = ('{"credit": [{"account_id": "a1", "is_overdue": false, "last_payment_amount": 1.5, "last_payment_date": null,'
            ' "last_statement_issue_date": null, "last_statement_balance": 2, "minimum_payment_amount": 3,'
            ' "next_payment_due_date": null, "aprs": []}]}')
    files = [(f"liabilities_bank_2024010{day}000000.json", f"2024-01-0{day} 00:00:00", body) for day in (1, 2)]
    listing = (spark.createDataFrame(files, "path string, at string, body string")
               .select("path", F.col("at").cast("timestamp").alias("modified_at"), "body"))
    listing.repartition(2).write.parquet(f"{scratch}/tables/feed_files.parquet")
    (spark.createDataFrame([], f"path string, pos int, {TRANSACTION_RECORD}")
     .write.parquet(f"{scratch}/tables/txn_records.parquet"))
    rows = ingest.all_feeds_tables(spark, f"{scratch}/tables", root=f"{scratch}/root").collect()
    # No recurring file has landed; the columns of the streams are there all the same.
    assert [(r.table_name, r.row_id, r.file_import_id, r.merchant_name) for r in rows] == [("credit", "a1", 2, None)]


def walk(parents):
    out = {}
    for node in parents:
        seen, cur, hops = {node}, node, 0
        while parents.get(cur) is not None:
            cur = parents[cur]
            hops += 1
            if cur in seen:
                cur, hops = None, None
                break
            seen.add(cur)
        out[node] = (cur, hops)
    return out


def test_chain_resolution_matches_a_direct_walk(spark):
    rnd = random.Random(11)
    n = 300
    parents = {f"n{i}": (f"n{rnd.randint(0, i - 1)}" if i and rnd.random() < 0.7 else None)
               for i in range(n)}
    parents.update({"c1": "c2", "c2": "c3", "c3": "c1", "t1": "c1", "s": "s"})
    edges = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.id: (r.root_id, r.hops) for r in RP.resolve_chains(edges).collect()}
    assert got == walk(parents)


def test_merge_plan_has_one_exchange_on_the_key_and_no_python(spark, data_dir):
    ld = TX.load_from_tables(spark, f"{data_dir}/sf0.001")
    captured = io.StringIO()
    with contextlib.redirect_stdout(captured):
        ld.current.explain()
    plan = captured.getvalue()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning(transaction_id") == 1


def test_report_scan_prunes_columns_and_pushes_the_feed_filter(spark, data_dir):
    captured = io.StringIO()
    with contextlib.redirect_stdout(captured):
        RP.account_activity(spark, f"{data_dir}/sf0.001").explain("formatted")
    plan = captured.getvalue()
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "pos:int" in line]
    assert schemas and all("payment_meta" not in s and "counterparties" not in s for s in schemas)
    assert "StringStartsWith(path,transactions_)" in plan
