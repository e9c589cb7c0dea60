"""Rules of the snapshot feeds on small documents built by the tests.
Ids, names and amounts are made up for the tests."""

import json
from decimal import Decimal

from ledgerflow.plans import accounts as AC
from ledgerflow.plans import assets as AS
from ledgerflow.plans import liabilities as LI
from ledgerflow.plans import recurring as RC
from tests.builders import listing, when


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def credit(acct, amount=10.0, aprs=None, **extra):
    c = {"account_id": acct, "is_overdue": False, "last_payment_amount": amount,
         "last_payment_date": "2025-01-01", "last_statement_issue_date": "2024-12-20",
         "last_statement_balance": 100.0, "minimum_payment_amount": 5.0,
         "next_payment_due_date": "2025-02-01",
         "aprs": aprs if aprs is not None else [{"apr_percentage": 19.99, "apr_type": "purchase_apr",
                                                 "balance_subject_to_apr": 1.0,
                                                 "interest_charge_amount": 0.5}]}
    c.update(extra)
    return c


def liab_file(day):
    return f"liabilities_Bank X_202501{day:02d}000000.json"


def test_liabilities_latest_snapshot_wins_and_aprs_follow(spark):
    docs = [(liab_file(1), when(1), json.dumps({"credit": [credit("c1", 1.0), credit("c2")]})),
            (liab_file(2), when(2), json.dumps({"credit": [credit("c1", 2.0, aprs=[])],
                                                "mortgage": None, "student": None}))]
    ld = LI.load_liabilities(listing(spark, docs))
    assert rows(ld.current, "account_id", "last_payment_amount", "file_import_id") == [
        ("c1", Decimal("2.00"), 2), ("c2", Decimal("10.00"), 1)]
    assert rows(ld.history, "account_id", "file_import_id", "written_import_id", "written_pos") == [
        ("c1", 2, 1, 0)]
    assert rows(ld.aprs_current, "account_id", "apr_pos") == [("c2", 0)]
    assert rows(ld.aprs_history, "account_id", "file_import_id") == [("c1", 2)]


def test_liabilities_missing_key_or_fatal_null_rejects_file(spark):
    missing = credit("c9")
    del missing["next_payment_due_date"]
    docs = [(liab_file(1), when(1), json.dumps({"credit": [credit("c1")]})),
            (liab_file(2), when(2), json.dumps({"credit": [credit("c1", 3.0), missing]})),
            (liab_file(3), when(3), json.dumps({"credit": [credit("c1", is_overdue=None)]})),
            (liab_file(4), when(4), json.dumps({"credit": None})),
            (liab_file(5), when(5), json.dumps({"credit": [credit("c1", 123456789.0)]})),
            (liab_file(6), when(6), '{"credit": [] } trailing')]
    ld = LI.load_liabilities(listing(spark, docs))
    assert rows(ld.files, "path", "status") == [
        (liab_file(1), "accepted"), (liab_file(2), "rejected"), (liab_file(3), "rejected"),
        (liab_file(4), "rejected"), (liab_file(5), "rejected"), (liab_file(6), "unreadable")]


def stream(sid, ids, amount=10.0):
    return {"stream_id": sid, "account_id": "a1", "category_id": "1", "description": "GYM",
            "merchant_name": "Gym", "first_date": "2024-01-01", "last_date": "2024-06-01",
            "frequency": "MONTHLY", "average_amount": {"amount": amount, "iso_currency_code": "CAD"},
            "last_amount": {"amount": amount, "iso_currency_code": "CAD"}, "is_active": True,
            "status": "MATURE", "is_user_modified": False, "last_user_modified_datetime": None,
            "personal_finance_category": {"primary": "P", "detailed": "D", "confidence_level": "HIGH"},
            "transaction_ids": ids}


def rec_file(day):
    return f"recurring_transactions_Bank_X_202501{day:02d}000000.json"


def test_known_stream_is_frozen_and_members_claimed_once(spark):
    docs = [(rec_file(1), when(1), json.dumps({"inflow_streams": [stream("s1", ["t1"])],
                                               "outflow_streams": []})),
            (rec_file(2), when(2), json.dumps({"inflow_streams": [stream("s1", ["t1", "t2"], 99.0),
                                                                  stream("s2", ["t1", "t3"])],
                                               "outflow_streams": []}))]
    ld = RC.load_recurring(listing(spark, docs))
    assert rows(ld.stream_table, "stream_id", "average_amount", "file_import_id") == [
        ("s1", Decimal("10.00"), 1), ("s2", Decimal("10.00"), 2)]
    assert rows(ld.members, "transaction_id", "stream_id") == [("t1", "s1"), ("t3", "s2")]


def test_inflow_and_outflow_are_separate_key_spaces(spark):
    docs = [(rec_file(1), when(1), json.dumps({"inflow_streams": [stream("s1", ["t1"])],
                                               "outflow_streams": [stream("s1", ["t1"])]}))]
    ld = RC.load_recurring(listing(spark, docs))
    assert rows(ld.stream_table, "direction", "stream_id") == [("inflow", "s1"), ("outflow", "s1")]
    assert ld.members.count() == 2
    assert rows(ld.ledger, "bank_name") == [("Bank_X",)]


def test_recurring_null_member_rejects_file(spark):
    docs = [(rec_file(1), when(1), json.dumps({"inflow_streams": [stream("s1", ["t1", None])],
                                               "outflow_streams": []}))]
    assert rows(RC.load_recurring(listing(spark, docs)).files, "status") == [("rejected",)]


def test_accounts_upsert_keeps_creation_time(spark):
    a1 = {"account_id": "a1", "mask": "1", "type": "depository", "subtype": "checking",
          "balances": {"available": 5.0, "current": 5.0, "limit": None, "iso_currency_code": "CAD"}}
    a1_later = dict(a1, name=None, balances={"available": None, "current": 7.125})
    docs = [("accounts_Bank X_20250101000000.json", when(1), json.dumps([a1])),
            ("accounts_Bank X_20250201000000.json", when(2), json.dumps([a1_later])),
            ("accounts_Bank X_20250301000000.json", when(3), json.dumps([{"account_id": "a2"}]))]
    out = AC.refresh_accounts(listing(spark, docs)).collect()
    assert len(out) == 1
    row = out[0]
    assert row["available_balance"] is None and row["current_balance"] == Decimal("7.13")
    assert row["name"] is None and row["official_name"] == ""
    assert str(row["created_at"]).startswith("2025-01-01") and str(row["updated_at"]).startswith("2025-02-01")


def test_category_levels_are_null_padded_and_cut_at_three(spark):
    cats = {"categories": [{"category_id": "1", "group": "g", "hierarchy": []},
                           {"category_id": "2", "group": "g", "hierarchy": ["A"]},
                           {"category_id": "3", "group": "g", "hierarchy": ["A", "B", "C"]},
                           {"category_id": "4", "group": "g", "hierarchy": ["A", "B", "C", "D"]}]}
    out = AC.refresh_categories(listing(spark, [("categories_20250101000000.json", when(1),
                                                 json.dumps(cats))]))
    assert rows(out, "category_id", "hierarchy_level1", "hierarchy_level2", "hierarchy_level3") == [
        ("1", None, None, None), ("2", "A", None, None), ("3", "A", "B", "C"), ("4", "A", "B", "C")]


def report(rid, day, current):
    acct = {"account_id": "a1", "mask": "1", "name": "Chq", "official_name": None, "type": "depository",
            "subtype": "checking", "days_available": 731.0,
            "balances": {"available": None, "current": current, "iso_currency_code": "CAD"},
            "transactions": [{"transaction_id": f"x{rid}", "account_id": "other", "amount": 1.005,
                              "iso_currency_code": "CAD", "original_description": "D",
                              "date": "2025-01-01", "pending": False}],
            "historical_balances": [{"date": "2025-01-01", "current": current, "iso_currency_code": "CAD"}]}
    item = {"item_id": "i1", "institution_name": "Bank", "institution_id": "ins_1",
            "date_last_updated": f"2025-01-{day:02d}T10:00:00Z", "accounts": [acct]}
    return json.dumps({"report": {"asset_report_id": rid, "date_generated": f"2025-01-{day:02d}T10:00:00Z",
                                  "days_requested": 731.0, "items": [item]}, "warnings": []})


def test_asset_first_write_wins_but_balances_append(spark):
    docs = [("asset_report_20250101000000.json", when(1), report("r1", 1, 1.0)),
            ("asset_report_20250102000000.json", when(2), report("r2", 2, 2.0))]
    ld = AS.load_assets(listing(spark, docs))
    assert rows(ld.account_table, "account_id", "current", "asset_report_id", "days_available") == [
        ("a1", Decimal("1.00"), "r1", 731)]
    assert rows(ld.balance_table, "asset_report_id") == [("r1",), ("r2",)]
    assert rows(ld.transaction_table, "transaction_id", "account_id", "amount") == [
        ("xr1", "other", Decimal("1.01")), ("xr2", "other", Decimal("1.01"))]
    assert rows(AS.latest_balances(ld.rows.balances), "account_id", "asset_report_id") == [("a1", "r2")]


def test_asset_fatal_null_rejects_file(spark):
    bad = json.loads(report("r1", 1, 1.0))
    bad["report"]["items"][0]["accounts"][0]["balances"] = None
    ld = AS.load_assets(listing(spark, [("asset_report_20250101000000.json", when(1), json.dumps(bad))]))
    assert rows(ld.files, "status") == [("rejected",)]
