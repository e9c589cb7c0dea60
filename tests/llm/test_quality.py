import numpy as np
import pyarrow as pa
import zlib

from ledgerflow.llm import quality


def made_up_text(rng, good):
    """Invented words; bad texts carry marks after every word."""
    words = ["".join(rng.choice(list("aeioulnst"), rng.integers(2, 8))) for _ in range(rng.integers(5, 60))]
    return (" " if good else "## ").join(words) + "."


def test_pairs_equal_their_sum_one_by_one():
    rng = np.random.default_rng(1)
    machine = quality.Machine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(3, quality.FEATURES)))
    x = quality.describe(pa.array(["One two two, three", "", None, "A"]))
    for text, margin in enumerate(machine.margins(x)):
        own = np.flatnonzero(x.rows == text)
        names, values = x.names[own], x.values[own]
        expected = 0.3 + values @ machine.weights[names] + sum(
            values[i] * values[j] * (machine.vectors[:, names[i]] @ machine.vectors[:, names[j]])
            for i in range(len(own)) for j in range(i))
        assert abs(margin - expected) < 1e-9


def test_held_out_accuracy_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    good = rng.random(600) < 0.8
    texts = [made_up_text(rng, g) for g in good]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(900, None, ""), (900, "", ""), (None, "word " * 50_000, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(901, None), (None, 1), (3, int(good[3]))],
                                   "doc_id bigint, quality int")
    found = quality.scored(documents, quality.train(documents, labels, texts=300)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert np.mean([(r.score >= 0.5) == good[r.doc_id] for r in held]) > 0.95


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.scored(documents, quality.train(documents, labels)).count() == 0


def test_training_is_bounded_by_features_too(spark):
    """Whole texts are left out when all together would have too many features."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(3000 if i % 2 else 3)), i % 2) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    everything, _ = quality.training_features(frame, quality.describe)
    x, labels = quality.training_features(frame, quality.describe, features=20_000)
    assert everything.texts == 60 and 0 < x.texts < 60 and len(labels) == x.texts
    assert len(x.rows) <= 20_000 and (np.diff(x.rows) >= 0).all()
    assert 0 < quality.training_features(frame, quality.describe, texts=7)[0].texts <= 7
