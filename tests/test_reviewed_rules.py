"""Readable documents, numbering over partitions, pointer chains and unseen labels."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.json_text import is_single_document
from ledgerflow.functions.sequence import with_sequence
from ledgerflow.plans.models import LABEL, predict_categories
from ledgerflow.plans.reports import resolve_chains


@pytest.mark.parametrize("text, readable", [
    ("[]", True), (' {"a": 1}\n', True), ('{"a": 1, "a": 2}', True), ('[{"a": [1, "x,]"]}]', True),
    ('[],"a":1', False), ("{'a':1}", False), ("[NaN]", False), ("[] []", False), ("[],[]", False), ('{"a": 1', False),
    ("1", False), ("", False), ("[]]", False), (None, None)])
def test_readable_documents(spark, text, readable):
    frame = spark.createDataFrame([(text,)], "body string")
    assert frame.select(is_single_document("body")).first()[0] is readable


def test_numbers_follow_the_order_over_partitions(spark):
    frame = spark.range(500).select((F.col("id") * 37 % 500).alias("place")).repartition(7)
    found = with_sequence(frame, ["place"], "n", 10)
    assert frame.columns == ["place"]
    assert {(r.place, r.n) for r in found.collect()} == {(i, i + 10) for i in range(500)}


def test_chains_and_cycles(spark):
    edges = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("x", "y"), ("y", "x"), ("z", "x")]
    found = {r.id: (r.root_id, r.hops) for r in resolve_chains(spark.createDataFrame(edges, "id string, parent string")).collect()}
    assert found == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "x": (None, None), "y": (None, None),
                     "z": (None, None)}


def test_a_label_unseen_in_training_is_still_predicted(spark):
    rows = [("ta", "coffee", "FOOD"), ("tb", "rent", "HOME"), ("t1", "coffee", "FOOD"), ("t2", "coffee", "ONLY_HERE")]
    frame = spark.createDataFrame(rows, f"transaction_id string, name string, {LABEL} string").withColumns(
        {"merchant_name": F.lit(None).cast("string"), "payment_channel": F.lit("online"), "amount": F.lit(5.0)})
    found = {r.transaction_id: (r.label, r.predicted) for r in predict_categories(frame).collect()}
    assert found == {"t1": ("FOOD", "FOOD"), "t2": ("ONLY_HERE", "FOOD")}
