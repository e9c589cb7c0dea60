"""Replacement, archiving and file-rejection rules of the transaction load,
on small deliveries built by the tests."""

from decimal import Decimal


from ledgerflow.plans import transactions as TX
from ledgerflow.store import Warehouse
from tests.builders import listing, records, tx_file, tx_landing, txn, when


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_delivery_replaces_and_old_version_is_archived(spark):
    f1, f2 = tx_file("Bank A", 1), tx_file("Bank A", 2)
    ld = TX.load_transactions(*tx_landing(spark, [(f1, [txn("t1", 10), txn("t2", 20)]),
                                                  (f2, [txn("t1", 11)])]))
    assert rows(ld.current, "transaction_id", "amount", "file_import_id") == [
        ("t1", Decimal("11.00"), 2), ("t2", Decimal("20.00"), 1)]
    assert rows(ld.history, "transaction_id", "amount", "file_import_id", "written_import_id") == [
        ("t1", Decimal("10.00"), 2, 1)]


def test_identical_redelivery_is_archived_too(spark):
    ld = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 1), [txn("t1")]),
                                                  (tx_file("B", 2), [txn("t1")])]))
    assert rows(ld.current, "transaction_id", "file_import_id") == [("t1", 2)]
    assert rows(ld.history, "transaction_id", "file_import_id") == [("t1", 2)]


def test_key_repeated_in_one_file_supersedes_itself(spark):
    ld = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 1), [txn("t1", 10), txn("t1", 12)])]))
    assert rows(ld.current, "transaction_id", "amount") == [("t1", Decimal("12.00"))]
    assert rows(ld.history, "amount", "file_import_id", "written_pos") == [(Decimal("10.00"), 1, 0)]


def test_posted_twin_does_not_retire_pending(spark):
    ld = TX.load_transactions(*tx_landing(spark, [
        (tx_file("B", 1), [txn("t1", pending=True)]),
        (tx_file("B", 2), [txn("t2", pending_transaction_id="t1")])]))
    assert rows(ld.current, "transaction_id") == [("t1",), ("t2",)]
    assert ld.history.count() == 0


def test_counterparties_replaced_as_a_set(spark):
    cp = {"name": "A", "type": "merchant"}
    ld = TX.load_transactions(*tx_landing(spark, [
        (tx_file("B", 1), [txn("t1", counterparties=[cp, cp])]),
        (tx_file("B", 2), [txn("t1")])]))
    assert ld.counterparties_current.count() == 0
    assert rows(ld.counterparties_history, "name", "cp_pos", "file_import_id") == [
        ("A", 0, 2), ("A", 1, 2)]


def test_bad_record_rejects_whole_file(spark):
    good, bad = tx_file("B", 1), tx_file("B", 2)
    ld = TX.load_transactions(*tx_landing(spark, [
        (good, [txn("t1")]), (bad, [txn("t2"), txn("t3", category=None)])]))
    assert rows(ld.current, "transaction_id") == [("t1",)]
    assert rows(ld.rejected, "path", "reason") == [(bad, "bad_record")]
    assert rows(ld.register, "file_name") == [(good,)]


def test_null_category_element_and_long_name_are_rule_breaks(spark):
    recs = [txn("t1", category=["Food", None]), txn("t2", name="x" * 256), txn("t3", name="x" * 255)]
    ld = TX.load_transactions(*tx_landing(spark, [(tx_file("B", 1), recs)]))
    reasons = sorted(r for row in ld.records.collect() for r in row["problems"])
    assert reasons == ["length:name", "null:category_element"]


def test_amounts_round_half_up_and_overflow_rejects(spark):
    ld = TX.load_transactions(*tx_landing(spark, [
        (tx_file("B", 1), [txn("t1", 2.675), txn("t2", -2.665)]),
        (tx_file("B", 2), [txn("t3", 123456789.0)])]))
    assert rows(ld.current, "transaction_id", "amount") == [
        ("t1", Decimal("2.68")), ("t2", Decimal("-2.67"))]
    assert rows(ld.rejected, "reason") == [("bad_record",)]


def test_unreadable_body_and_empty_file(spark):
    files = [(tx_file("B", 1), when(1), None), (tx_file("B", 2), when(2), '[{"transaction_id": '),
             (tx_file("B", 3), when(3), "[]"), (tx_file("B", 4), when(4), "[] []"),
             ("transactions_B_20250105000000.json.partial", when(5), None)]
    ld = TX.load_transactions(listing(spark, files), records(spark, {tx_file("B", 1): [txn("t1")]}))
    assert rows(ld.rejected, "path", "reason") == [(tx_file("B", 2), "unreadable"),
                                                   (tx_file("B", 4), "unreadable")]
    assert rows(ld.register, "import_id", "file_name") == [(1, tx_file("B", 1)), (2, tx_file("B", 3))]


def test_records_inside_landed_bodies_load_too(spark):
    import json
    body = json.dumps([txn("t9", 5.0)])
    ld = TX.load_transactions(listing(spark, [(tx_file("B", 1), when(1), body)]), None)
    assert rows(ld.current, "transaction_id", "amount") == [("t9", Decimal("5.00"))]


def test_fetch_order_not_listing_order(spark):
    newer, older = tx_file("B", 9), tx_file("B", 2)
    files = [(newer, when(1), None), (older, when(2), None)]
    recs = records(spark, {newer: [txn("t1", 99)], older: [txn("t1", 1)]})
    ld = TX.load_transactions(listing(spark, files), recs)
    assert rows(ld.current, "amount", "file_import_id") == [(Decimal("99.00"), 2)]
    landed = TX.load_transactions(listing(spark, files), recs, order=TX.LANDING_ORDER)
    assert rows(landed.current, "amount") == [(Decimal("1.00"),)]


def test_bank_keeps_underscores_and_copies_count_once(spark):
    path = "transactions_Big_Bank_20240101000000.json"
    files = [(path, when(1), None), (path, when(1), None)]
    recs = records(spark, {path: [txn("t1")]}).unionByName(records(spark, {path: [txn("t1")]}))
    ld = TX.load_transactions(listing(spark, files), recs)
    assert rows(ld.ledger, "bank_name") == [("Big_Bank",)]
    assert ld.current.count() == 1 and ld.history.count() == 0
    assert rows(ld.register, "description") == [
        ("Transactions data for Big_Bank fetched at 2024-01-01 00:00:00",)]


def test_stored_loads_are_incremental_and_replay_is_a_no_op(spark, scratch):
    wh = Warehouse(spark, scratch)
    f1, f2 = tx_file("B", 1), tx_file("B", 2)
    lst1, rec1 = tx_landing(spark, [(f1, [txn("t1", 10), txn("t2", 20)])])
    TX.run_load(wh, lst1, rec1)
    lst2, rec2 = tx_landing(spark, [(f1, [txn("t1", 10), txn("t2", 20)]), (f2, [txn("t1", 11)])])
    TX.run_load(wh, lst2, rec2)
    cur = wh.read(TX.CURRENT_TABLE, "transaction_id string")
    hist = wh.read(TX.HISTORY_TABLE, "transaction_id string")
    assert rows(cur, "transaction_id", "amount", "file_import_id") == [
        ("t1", Decimal("11.00"), 2), ("t2", Decimal("20.00"), 1)]
    assert rows(hist, "transaction_id", "file_import_id", "written_import_id") == [("t1", 2, 1)]
    before = sorted(map(tuple, cur.collect()))
    TX.run_load(wh, lst2, rec2)
    after = sorted(map(tuple, wh.read(TX.CURRENT_TABLE, "transaction_id string").collect()))
    assert before == after
    assert wh.read(TX.LEDGER_TABLE, TX.LEDGER_SCHEMA).count() == 2


def test_purge_removes_import_and_restores_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    lst, rec = tx_landing(spark, [(tx_file("B", 1), [txn("t1", 10), txn("t2", 20)]),
                                  (tx_file("B", 2), [txn("t1", 11)])])
    TX.run_load(wh, lst, rec)
    TX.purge_import_id(wh, 2)
    cur = wh.read(TX.CURRENT_TABLE, "transaction_id string")
    assert rows(cur, "transaction_id", "file_import_id") == [("t2", 1)]
    assert wh.read(TX.HISTORY_TABLE, "transaction_id string").count() == 0


def test_batch_split_does_not_matter(spark, scratch):
    """Loading files one run at a time gives the tables of one big run."""
    import random
    rnd = random.Random(7)
    deliveries = []
    for day in range(1, 7):
        recs = [txn(f"t{rnd.randint(1, 6)}", float(rnd.randint(1, 50))) for _ in range(rnd.randint(0, 4))]
        deliveries.append((tx_file("B", day), recs))
    lst, rec = tx_landing(spark, deliveries)
    whole = TX.load_transactions(lst, rec)
    wh = Warehouse(spark, scratch)
    for k in range(1, len(deliveries) + 1):
        part_lst, part_rec = tx_landing(spark, deliveries[:k])
        TX.run_load(wh, part_lst, part_rec)
    cols = ["transaction_id", "amount", "file_import_id"]
    assert rows(wh.read(TX.CURRENT_TABLE, "transaction_id string"), *cols) == rows(whole.current, *cols)
    hcols = ["transaction_id", "amount", "file_import_id", "written_import_id", "written_pos"]
    assert rows(wh.read(TX.HISTORY_TABLE, "transaction_id string"), *hcols) == rows(whole.history, *hcols)
    n_records = sum(len(r) for _, r in deliveries)
    assert whole.current.count() + whole.history.count() == n_records
