"""Daily balances, payments to come and the reporting table, compared with plain loops.
Ids, names and amounts are made up for the tests."""

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ledgerflow.plans import outlook

DAY = dt.timedelta(days=1)


def test_daily_balances_follow_the_movements(spark):
    rng = random.Random(4)
    kinds = ["depository", "credit", "loan", None]
    accounts = [(f"a{i}", Decimal(rng.randint(-9999, 9999)) / 100 if i != 5 else None, rng.choice(["CAD", None]), kinds[i % 4],
                 dt.datetime(2025, 3, rng.randint(1, 20), 23, tzinfo=dt.timezone.utc)) for i in range(12)]
    moves = [(f"a{rng.randint(0, 13)}", rng.choice(["CAD", "CAD", None, "cad"]), dt.date(2025, 2, 1) + rng.randint(0, 60) * DAY if rng.random() < .95 else None,
              Decimal(rng.randint(-5000, 5000)) / 100 if rng.random() < .95 else None, rng.random() < .1) for _ in range(150)]
    found = outlook.daily_balances(
        spark.createDataFrame(accounts, "account_id string, current_balance decimal(15,2), iso_currency_code string, type string, updated_at timestamp"),
        spark.createDataFrame(moves, "account_id string, iso_currency_code string, date date, amount decimal(10,2), pending boolean"))
    expected = {}
    for name, balance, currency, kind, updated in accounts:
        if balance is None:
            continue
        own = defaultdict(Decimal)
        for account, code, date, amount, pending in moves:
            if account == name and code == currency and date and date <= updated.date() and amount is not None and not pending:
                own[date] += amount
        day = min([*own, updated.date()])
        while day <= updated.date():
            later = sum(x for d, x in own.items() if d > day)
            expected[name, day] = (own.get(day, Decimal(0)), balance + (-later if kind in ("credit", "loan") else later))
            day += DAY
    assert {(r.account_id, r.date): (r.moved, r.balance) for r in found.collect()} == expected


def later(last, frequency, k):
    if frequency in outlook.PERIOD_DAYS:
        return last + k * outlook.PERIOD_DAYS[frequency] * DAY
    month = last.month - 1 + k * outlook.PERIOD_MONTHS[frequency]
    year, month = last.year + month // 12, month % 12 + 1
    return dt.date(year, month, min(last.day, calendar.monthrange(year, month)[1]))


def test_expected_payments(spark):
    rng = random.Random(9)
    names = [*outlook.PERIOD_DAYS, *outlook.PERIOD_MONTHS, "UNKNOWN", None]
    streams = [(rng.choice(["outflow", "outflow", "inflow"]), f"s{i}", "a", rng.choice(names),
                dt.date(2023, 12, 25) + rng.randint(0, 900) * DAY if i % 9 else None, rng.random() < .8, Decimal(i)) for i in range(400)]
    credit = [(f"c{i}", dt.date(2025, 12, 28) + i * DAY, None) for i in range(80)] + [("none", None, None)]
    frame = spark.createDataFrame(streams, "direction string, stream_id string, account_id string, frequency string, last_date date, is_active boolean, average_amount decimal(10,2)")
    due = spark.createDataFrame(credit, "account_id string, next_payment_due_date date, minimum_payment_amount decimal(10,2)")
    for as_of, days in ((dt.date(2025, 12, 31), 30), (dt.date(2025, 2, 27), 3)):
        end = as_of + days * DAY
        expected = {("credit", i, d) for i, d, _ in credit if d and as_of < d <= end}
        for direction, name, _, frequency, last, active, _ in streams:
            if direction == "outflow" and active and last and frequency in names[:5]:
                expected |= {("stream", name, d) for k in range(1, 150) if as_of < (d := later(last, frequency, k)) <= end}
        found = outlook.expected_payments(frame, due, as_of, days).collect()
        assert len(found) == len(expected) and {(r.kind, r.id, r.due_date) for r in found} == expected


def test_pending_copies_leave_the_report(spark):
    cur = spark.createDataFrame([("p1", None), ("t1", "p1"), ("t2", "gone"), ("t3", "t3")], "transaction_id string, pending_transaction_id string")
    assert {r.transaction_id for r in outlook.without_posted(cur).collect()} == {"t1", "t2", "t3"}


def test_the_report_keeps_every_other_transaction(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    report = outlook.transactions_report(spark, tables)
    current = outlook.TX.current_transactions(spark, tables)
    assert report.columns == list(outlook.REPORT_COLUMNS)
    rows = report.collect()
    assert len(rows) == outlook.without_posted(current).count() == len({r.transaction_id for r in rows})
    assert all(r.bank_name for r in rows) and any(r.account_name for r in rows) and any(r.category_level1 for r in rows)
