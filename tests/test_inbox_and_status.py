"""Newly arrived documents, load status and net worth.

All names, ids and amounts are made up for the tests."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ledgerflow.operators import documents as D
from ledgerflow.operators import enrich as E
from ledgerflow.operators import transactions as T
from ledgerflow.plans import accounts as AC
from ledgerflow.plans import assets as AS
from ledgerflow.plans import crossfeed as CF
from ledgerflow.plans import recurring as RC
from ledgerflow.plans import stored as ST
from ledgerflow.plans import transactions as TX

from .builders import doc, listing, txn, tx_file, when


def test_documents_report_missing_and_null_keys_apart(spark):
    lacking = txn("t2")
    del lacking["location"], lacking["name"]
    body = doc([txn("t1"), lacking, txn("t3", payment_meta=None, counterparties=None), txn("t4", category=["Food", None]),
                txn("t5", amount=123456789.0), txn("t6", merchant_name=None)])
    files = TX.transaction_files(listing(spark, [(tx_file("b", 1), when(1), body)]))
    found = {(r.pos, p) for r in T.records_from_bodies(files).collect() for p in r.problems}
    assert found == {(1, "missing:location"), (1, "missing:name"), (2, "null:payment_meta"), (2, "null:counterparties"),
                     (3, "null:category_element"), (4, "range:amount")}


def test_a_missing_key_refuses_the_whole_file(spark):
    lacking = txn("t2")
    del lacking["pending"]
    load = TX.load_transactions(listing(spark, [(tx_file("b", 1), when(1), doc([txn("t1"), lacking])),
                                                (tx_file("b", 2), when(2), doc([txn("t3")])),
                                                (tx_file("b", 3), when(3), "{}")]), None)
    assert {r.transaction_id for r in load.current.collect()} == {"t3"}
    assert {r.path for r in load.rejected.collect()} == {tx_file("b", 1), tx_file("b", 3)}


def test_refused_accounts_files_name_every_bad_position(spark):
    def name(day):
        return f"accounts_b_202501{day:02d}000000.json"
    good = {"account_id": "a", "balances": {}}
    files = listing(spark, [(name(1), when(1), doc([good])), (name(2), when(2), "[]"), (name(3), when(3), doc(good)),
                            (name(4), when(4), None), (name(5), when(5), "[1] 2"),
                            (name(6), when(6), doc([good, {"account_id": None}, None, {"account_id": "b", "balances": None}]))])
    found = {(r.path, r.reason): r.positions for r in AC.refused_accounts(files).collect()}
    assert found == {(name(3), "unreadable"): [], (name(4), "unreadable"): [], (name(5), "unreadable"): [],
                     (name(6), "null:account_id"): [1, 2], (name(6), "null:balances"): [1, 2, 3]}


def test_unclaimed_members_come_from_ignored_copies_only(spark):
    rows = [("inflow", "s1", 1, 0, ["t1"]), ("inflow", "s1", 2, 0, ["t1", "t2", "t3", "t3"]), ("inflow", "s1", 3, 0, ["t2"]),
            ("inflow", "s2", 3, 1, ["t3"]), ("outflow", "s1", 3, 0, ["t2"])]
    seen = spark.createDataFrame(rows, "direction string, stream_id string, import_id bigint, pos int, transaction_ids array<string>")
    found = RC.unclaimed_members(RC.RecurringLoad(files=None, ledger=None, occurrences=seen)).collect()
    assert [tuple(r) for r in found] == [("inflow", "s1", "t2", 2)]


def test_net_worth_carries_balances_over_days_without_any(spark):
    day = dt.date(2025, 1, 1)
    rows = [("a", day, "10.00", "CAD", 1, "r1"), ("a", day, "11.00", "CAD", 2, "r0"), ("d", day + dt.timedelta(2), "4.00", "CAD", 1, "r1"),
            ("a", day + dt.timedelta(3), "9.50", "CAD", 1, "r1"), ("a", day, "7.00", None, 1, "r1"), ("a", None, "99.00", "CAD", 1, "r1")]
    balances = spark.createDataFrame(rows, "account_id string, date date, current string, iso_currency_code string, "
                                           "date_generated int, asset_report_id string")
    balances = balances.withColumn("current", F.col("current").cast("decimal(10,2)"))
    kinds = spark.createDataFrame([("a", None), ("d", "loan")], "account_id string, type string")
    found = {(r.iso_currency_code, r.date.day): (r.accounts, str(r.assets), str(r.debts), str(r.net_worth))
             for r in AS.daily_net_worth(balances.union(balances), kinds).collect()}
    assert found == {("CAD", 1): (1, "11.00", "0.00", "11.00"), ("CAD", 2): (1, "11.00", "0.00", "11.00"),
                     ("CAD", 3): (2, "11.00", "4.00", "7.00"), ("CAD", 4): (2, "9.50", "4.00", "5.50"),
                     (None, 1): (1, "7.00", "0.00", "7.00")}


def test_the_latest_enrichment_result_wins_whole(spark):
    def result(line, name):
        return {"id": line, "enrichments": {"merchant_name": name, "personal_finance_category": {"primary": "FOOD"}}}
    files = listing(spark, [("enriched_20250101000000.json", when(1), doc([result("1", "Old"), result("2", "Kept")])),
                            ("enriched_20250102000000.json", when(1), doc([{"transactions": [result("1", "New"), result("1", None)]}])),
                            ("enriched_20250103000000.json", when(1), "[")])
    lines = spark.createDataFrame([("1",), ("2",), ("3",)], "id string")
    found = E.with_results(lines, E.landed_results(D.readable_documents(files, "enriched"))).collect()
    assert {r.id: (r.enriched, r.merchant_name, r.category_primary) for r in found} == {
        "1": (True, None, "FOOD"), "2": (True, "Kept", "FOOD"), "3": (False, None, None)}


def test_load_status_counts_failures_since_the_last_loaded_file(spark):
    at = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [("accounts", "b", "1", at, "rejected"), ("accounts", "b", "2", at, "accepted"), ("accounts", "b", "3", at, "unreadable"),
         ("liabilities", "b", "1", at, "rejected")],
        "feed string, bank_name string, stamp string, fetched_at timestamp, status string")
    links = spark.createDataFrame([(1, "b", ""), (2, "c", "key")], "token_id bigint, bank_name string, credential_ref string")
    found = {(r.token_id, r.feed): (r.has_credential, r.files, r.last_outcome, r.failed_since)
             for r in CF.load_status(links, files).collect()}
    assert found == {(1, "accounts"): (False, 3, "unreadable", 1), (1, "liabilities"): (False, 1, "rejected", 1),
                     (1, "transactions"): (False, 0, None, 0), **{(2, f): (True, 0, None, 0) for f in CF.STATUS_FEEDS}}


def test_changes_between_states_count_repeated_rows(spark):
    before, after = (spark.createDataFrame([(x,) for x in rows], "v string") for rows in ([None, "a", "a"], ["a", "b", None]))
    assert tuple(ST.changes_between(before, after).first()) == (3, 3, 1, 1)
    assert tuple(ST.changes_between(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)


def test_the_audit_finds_duplicates_and_orphans(spark):
    def table(columns, *rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))
    tables = {
        "transactions": table("transaction_id", ("t1",), ("t1",)), "transaction_counterparties": table("transaction_id", ("t2",)),
        "liabilities_credit": table("account_id"), "liabilities_credit_apr": table("account_id"),
        "recurring_streams": table("direction stream_id", ("inflow", "s")),
        "recurring_members": table("direction stream_id transaction_id", ("outflow", "s", "t1")),
        "asset_report": table("asset_report_id"), "asset_item": table("item_id asset_report_id"),
        "asset_account": table("account_id asset_report_id"), "asset_transaction": table("transaction_id asset_report_id"),
        "asset_historical_balance": table("asset_report_id")}
    found = {(r.table_name, r.check, r.key_value, r.rows) for r in CF.audit(tables).collect()}
    assert found == {("transactions", "duplicate", "t1", 2), ("transaction_counterparties", "orphan", "t2", 1),
                     ("recurring_members", "orphan", "outflow|s", 1)}
