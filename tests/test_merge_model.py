"""The set-based transaction load against a sequential model of its rules,
on random deliveries (made up for the test): files are taken in fetch order,
a file with a bad record is skipped whole, and each record replaces the
current version of its key, which is archived under the replacing import."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.plans import transactions as TX
from tests.builders import listing, records, tx_file, txn, when


def sequential_model(deliveries):
    """deliveries: [(path, [record...], listed_twice)] in fetch order."""
    current, history, ledger = {}, [], []
    for path, recs, _ in deliveries:
        if any(r["category"] is None for r in recs):
            continue
        import_id = len(ledger) + 1
        ledger.append(path)
        for pos, r in enumerate(recs):
            key = r["transaction_id"]
            if key in current:
                old_amount, old_import, old_pos = current[key]
                history.append((key, old_amount, import_id, old_import, old_pos))
            current[key] = (Decimal(str(r["amount"])).quantize(Decimal("0.01")), import_id, pos)
    cur = sorted((k, a, i) for k, (a, i, _) in current.items())
    return cur, sorted(history), ledger


record = st.builds(
    lambda key, amount, bad: txn(f"t{key}", amount, category=None if bad else ["Food"]),
    st.integers(0, 5), st.integers(1, 500).map(lambda c: c / 4),
    st.sampled_from([False] * 12 + [True]))
delivery = st.tuples(st.lists(record, max_size=4), st.booleans())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=1, max_size=5))
def test_load_matches_sequential_model(spark, batches):
    deliveries = [(tx_file("Bank", day + 1), recs, twice) for day, (recs, twice) in enumerate(batches)]
    files, per_file = [], {}
    for i, (path, recs, twice) in enumerate(deliveries):
        files += [(path, when(i + 1), None)] * (2 if twice else 1)
        per_file[path] = recs
    recs_df = records(spark, per_file)
    twice_paths = {p: r for p, r, t in deliveries if t}
    if twice_paths:
        recs_df = recs_df.unionByName(records(spark, twice_paths))
    load = TX.load_transactions(listing(spark, files), recs_df)
    cur = sorted((r.transaction_id, r.amount, r.file_import_id) for r in load.current.collect())
    hist = sorted((r.transaction_id, r.amount, r.file_import_id, r.written_import_id, r.written_pos)
                  for r in load.history.collect())
    ledger = [r.file_name for r in load.register.orderBy("import_id").collect()]
    assert (cur, hist, ledger) == sequential_model(deliveries)


def recurring_model(files):
    """files: [{direction: [(stream_id, [member ids])]}] in fetch order."""
    streams, members = {}, {}
    for import_id, doc in enumerate(files, start=1):
        for direction in ("inflow", "outflow"):
            for sid, ids in doc[direction]:
                if (direction, sid) in streams:
                    continue
                streams[(direction, sid)] = import_id
                for tid in ids:
                    members.setdefault((direction, tid), (sid, import_id))
    return (sorted((d, s, i) for (d, s), i in streams.items()),
            sorted((d, t, s, i) for (d, t), (s, i) in members.items()))


stream_spec = st.tuples(st.sampled_from(["s1", "s2", "s3"]),
                        st.lists(st.sampled_from(["t1", "t2", "t3", "t4"]), max_size=3))
recurring_doc = st.fixed_dictionaries({"inflow": st.lists(stream_spec, max_size=3),
                                       "outflow": st.lists(stream_spec, max_size=2)})


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(recurring_doc, min_size=1, max_size=4))
def test_recurring_load_matches_sequential_model(spark, files):
    import json
    from ledgerflow.plans import recurring as RC
    from tests.test_document_feeds import rec_file, stream
    docs = [(rec_file(i + 1), when(i + 1), json.dumps({
        "inflow_streams": [stream(s, ids) for s, ids in f["inflow"]],
        "outflow_streams": [stream(s, ids) for s, ids in f["outflow"]]})) for i, f in enumerate(files)]
    load = RC.load_recurring(listing(spark, docs))
    got_streams = sorted((r.direction, r.stream_id, r.file_import_id) for r in load.stream_table.collect())
    got_members = sorted((r.direction, r.transaction_id, r.stream_id, r.file_import_id)
                         for r in load.members.collect())
    assert (got_streams, got_members) == recurring_model(files)
