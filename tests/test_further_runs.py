"""Loading newly landed documents on top of stored tables, and fetching investment
transactions in pages.  Ids, names and amounts are made up for the tests."""

import json
from ledgerflow.plans import transactions as TX
from ledgerflow.store import Warehouse
from tests.builders import listing, tx_file, tx_landing, txn, when


def test_raw_documents_load_on_top_of_stored_transactions(spark, scratch):
    store = Warehouse(spark, scratch)
    TX.run_load(store, *tx_landing(spark, [(tx_file("B", 1), [txn("t1", 1), txn("t2", 2, merchant_name="Shop")])]))
    lacking = txn("t2", 9)
    del lacking["pending"]
    new = listing(spark, [(tx_file("B", 5), when(5), json.dumps([txn("t2", 3), txn("t3", 4)])),
                          (tx_file("B", 4), when(4), json.dumps([txn("t3", 5)])),
                          (tx_file("B", 6), when(6), json.dumps([txn("t1", 7), lacking])),
                          (tx_file("B", 7), when(7), json.dumps(txn("t1", 8))),
                          (tx_file("B", 1), when(8), json.dumps([txn("t1", 9)]))])
    for _ in range(2):  # the same documents again change nothing
        TX.run_load(store, new, None, arrays_only=True)
        found = {r.transaction_id: (float(r.amount), r.merchant_name, r.file_import_id) for r in TX.stored_current(store).collect()}
        assert found == {"t1": (1.0, None, 1), "t2": (3.0, None, 3), "t3": (4.0, None, 3)}
        history = store.read(TX.HISTORY_TABLE, "transaction_id string").select("transaction_id", "file_import_id").collect()
        assert sorted(map(tuple, history)) == [("t2", 3), ("t3", 3)]
    refused = {(r.path, r.reason) for r in store.read(TX.REJECTS_TABLE, TX.REJECTS_SCHEMA).collect()}
    assert refused == {(tx_file("B", 6), "bad_record"), (tx_file("B", 7), "unreadable")}


class Holdings:
    """Serves seven transactions to the first login, none to the second, and fails for the third half-way."""

    def __call__(self, credential, start, end, offset, count):
        if credential == "bad" and offset:
            raise ConnectionError("gone")
        rows = [] if credential == "empty" else [{"investment_transaction_id": f"i{n}", "security_id": f"s{n % 2}" if n else None,
                                                  "date": "2025-01-01", "amount": n + 0.5} for n in range(7)]
        page = rows[offset:offset + count]
        named = {r["security_id"] for r in page} - {None}
        return {"investment_transactions": page, "securities": [{"security_id": s, "name": s.upper()} for s in sorted(named)],
                "total_investment_transactions": len(rows)}
