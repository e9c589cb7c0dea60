import math

import numpy as np
import pytest

from ledgerflow.llm import vectors


def brute_force(rows, queries, best):
    def whole(v):
        return None if not v or any(x is None or not math.isfinite(x) for x in v) else [math.floor(1024 * x) for x in v]

    usable = [(i, w) for i, v in rows if i is not None and (w := whole(v))]
    found = []
    for q, own in [(i, w) for i, w in usable if i in queries]:
        scores = sorted((-sum(a * b for a, b in zip(own, w)), i) for i, w in usable if i != q and len(w) == len(own))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("best", [1, 10])
def test_nearest_vectors_equal_brute_force(spark, best):
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8) * (0.01 if i % 3 else 1)]) for i in range(400)]
    rows += [(500 + i, rows[7][1]) for i in range(15)]  # ties
    rows += [(600, None), (601, []), (602, [1.0, None] * 4), (603, [math.nan] * 8), (604, [math.inf] * 8),
             (605, [1.0, 2.0]), (606, [3.0, 1.0]), (607, [0.0] * 8), (None, [9.0] * 8)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, score int").repartition(3)
    queries = {0, 7, 100, 200, 503, 600, 603, 605, 607}
    found = vectors.nearest(frame, frame.where(frame.vec_id.isin(*queries)), best, block=64, query_block=4)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, queries, best)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.nearest(empty, empty).count() == 0
