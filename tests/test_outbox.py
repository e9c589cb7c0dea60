"""Resuming enrichment after a stopped run.  Requests and answers are made up for the tests."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

from ledgerflow.operators import documents as D
from ledgerflow.operators import enrich as E
from ledgerflow.plans.outbox import Outbox


class Service:
    """Answers requests and notes every call in a folder; some batches fail once."""

    def __init__(self, folder, failing=(), stopped_at=None):
        self.folder, self.failing, self.stopped_at = folder, failing, stopped_at

    def __call__(self, requests):
        key = requests[0]["batch_key"]
        if key in self.failing:
            raise ConnectionError("busy")
        Path(self.folder, f"{key}.{len(list(Path(self.folder).glob(key + '.*')))}").write_text(
            json.dumps([r["id"] for r in requests]))
        return [{"id": r["id"], "enrichments": {"merchant_name": r["description"].upper()}} for r in requests]


def test_a_second_run_sends_only_what_has_no_answer(spark, tmp_path):
    rows = [("a", i, str(i), f"shop {i}") for i in range(25)] + [("b", None, f"x{i}", "b") for i in range(7)] + [("a", 3, "3", "again")]
    outbox, calls = Outbox(spark, f"{tmp_path}/outbox"), tmp_path / "calls"
    calls.mkdir()
    outbox.fill(spark.createDataFrame(rows, "source string, number bigint, id string, description string"), ["number", "id"], batch_size=4)
    assert outbox.send(Service(str(calls), failing=("a-2",)), until={"a": 3, "b": 1}, wave_batches=2) == 1
    assert {p.name for p in calls.iterdir()} == {"a-1.0", "a-3.0", "b-1.0"}
    before = {(r.source, r.batch, r.id) for r in outbox.requests.collect()}

    resumed = Outbox(spark, f"{tmp_path}/outbox")
    assert resumed.send(Service(str(calls)), wave_batches=2) == 2
    assert {p.name for p in calls.iterdir()} == {f"a-{i}.0" for i in range(1, 8)} | {"b-1.0", "b-2.0"}
    assert {(r.source, r.batch, r.id) for r in resumed.requests.collect()} == before
    sent = Counter(i for p in calls.glob("a-*") for i in json.loads(p.read_text()))
    assert sent == Counter(str(i) for i in range(25))
    assert json.loads((calls / "a-1.0").read_text()) == ["0", "1", "2", "3"]
    assert resumed.open_requests.isEmpty() and resumed.send(Service(str(calls))) == 3

    landed = resumed.landed_documents(dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc))
    results = E.landed_results(D.readable_documents(landed, "enriched"))
    lines = spark.createDataFrame([("7",), ("none",)], "id string")
    assert {(r.id, r.enriched, r.merchant_name) for r in E.with_results(lines, results).collect()} == {
        ("7", True, "SHOP 7"), ("none", False, None)}
