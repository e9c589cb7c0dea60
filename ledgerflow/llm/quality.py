"""A factorisation machine that scores the quality of whole texts.

A text is described by hashed words, by figures of its structure (letters,
capitals, marks, repeats, line and word lengths) and by its length class.  The
machine gives each of these features a weight and a short vector; a pair of
features adds the product of their vectors to the score.  All pairs together
cost no more than the features themselves, since the sum over pairs is half of
the squared sum of the vectors less the sum of their squares.

Training reads a bounded number of labelled texts, chosen by a hash of their
ids; scoring reads every text whole, in the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare
from ledgerflow.session import new_scratch_dir

WORD_BUCKETS = 1 << 16
RANK = 4
TRAINING_TEXTS = 12_000
#: Features that the training texts have together at most: 12 bytes each in the driver.
TRAINING_FEATURES = 6_000_000

#: Structure figures are cut into classes at these shares of characters or words.
_SHARES = np.array([0.0, 0.002, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8, 0.95])
_FIGURES = 10
_CLASSES = 24
FEATURES = WORD_BUCKETS + _FIGURES * _CLASSES

_LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE, _STOP = range(6)


def _byte_kinds() -> np.ndarray:
    """Which bytes are letters (or part of one), capitals, digits, spaces, line ends, stops."""
    kinds = np.zeros((6, 256), bool)
    kinds[_LETTER, [*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    kinds[_CAPITAL, range(65, 91)] = True
    kinds[_DIGIT, range(48, 58)] = True
    kinds[_SPACE, [32, 9, 10, 11, 12, 13]] = True
    kinds[_LINE, 10] = True
    kinds[_STOP, [44, 46]] = True
    return kinds


_KIND_PAIRS = [low + (high << 32) for low, high in _byte_kinds().astype(np.int64).reshape(3, 2, 256)]


@lru_cache(maxsize=1 << 18)
def _bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_BUCKETS


class Features(NamedTuple):
    """The features of several texts: text ``rows[i]`` has ``names[i]`` with ``values[i]``."""

    rows: np.ndarray
    names: np.ndarray
    values: np.ndarray
    texts: int


def describe(texts: pa.Array, between: str = r"[ \t\n\v\f\r]+") -> Features:
    """Features of whole texts, with words split at ``between``; a null text is an empty one.

    The squares of a text's word values add up to 1, whatever its length.
    """
    texts = pc.fill_null(texts, "")
    count = len(texts)
    words = pc.split_pattern_regex(texts, between)
    ends = np.asarray(words.offsets).astype(np.int64)
    owner = np.repeat(np.arange(count), np.diff(ends))
    coded = words.flatten().dictionary_encode()
    buckets = np.fromiter(map(_bucket, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
    pairs, times = np.unique(owner * WORD_BUCKETS + buckets[np.asarray(coded.indices)], return_counts=True)
    rows, names = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    values = np.sqrt(times)
    values /= np.sqrt(np.maximum(np.bincount(rows, times, count), 1))[rows]

    data = texts.cast(pa.large_binary())
    bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + count + 1]
    letters = np.frombuffer(data.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    sizes = np.diff(bounds)

    kinds = []
    for pair in _KIND_PAIRS:  # two counters of 32 bits are summed up at once
        sums = np.diff(np.concatenate([[0], np.cumsum(pair[letters])])[bounds])
        kinds += [(sums & 0xFFFFFFFF) / np.maximum(sizes, 1), (sums >> 32) / np.maximum(sizes, 1)]
    word_count = np.maximum(np.diff(ends), 1)
    marks = np.clip(1 - kinds[_LETTER] - kinds[_DIGIT] - kinds[_SPACE] - kinds[_STOP], 0, 1)
    distinct = np.bincount(rows, minlength=count) / word_count
    figures = [np.searchsorted(_SHARES, x, side="right") for x in (
        kinds[_CAPITAL] / np.maximum(kinds[_LETTER], 1e-9), marks, kinds[_DIGIT], 10 * kinds[_STOP],
        20 * kinds[_LINE], distinct, kinds[_SPACE])]
    figures += [np.minimum(x.astype(np.int64), _CLASSES - 1) for x in (
        sizes / word_count, np.log2(word_count), np.log2(sizes + 1))]
    own = [WORD_BUCKETS + i * _CLASSES + f for i, f in enumerate(figures)]
    return Features(np.concatenate([rows, np.tile(np.arange(count), _FIGURES)]),
                    np.concatenate([names, *own]),
                    np.concatenate([values, np.full(_FIGURES * count, 0.5)]), count)


class Machine(NamedTuple):
    """Constant, weight of each feature, and vector of each feature."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, x: Features) -> np.ndarray:
        """Log odds that each text is good."""
        total = self.constant + np.bincount(x.rows, x.values * self.weights[x.names], x.texts)
        for vector in self.vectors:
            part = x.values * vector[x.names]
            total += (np.bincount(x.rows, part, x.texts) ** 2 - np.bincount(x.rows, part ** 2, x.texts)) / 2
        return total


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(x: Features, good: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.08) -> Machine:
    """Fits the machine by adaptive gradient steps; both labels weigh the same.

    With labels of one kind only, every text gets that label's prior.
    """
    rng = np.random.default_rng(7)
    shares = np.array([np.mean(good == 0), np.mean(good == 1)]) if len(good) else np.array([0.5, 0.5])
    if not shares.all():
        sign = 1.0 if shares[1] else -1.0
        return Machine(3 * sign, np.zeros(FEATURES), np.zeros((RANK, FEATURES)))
    weight = (0.5 / shares)[good.astype(np.int64)]
    x = in_order(x)
    names, values, begins = x.names, x.values, np.searchsorted(x.rows, np.arange(x.texts + 1, dtype=x.rows.dtype))
    constant, constant_seen = 0.0, 1e-8
    table = np.concatenate([np.zeros((1, FEATURES)), rng.normal(0, 0.02, (RANK, FEATURES))])
    seen = np.full_like(table, 1e-8)
    for _ in range(epochs):
        shuffled = rng.permutation(x.texts)
        for at in range(0, x.texts, batch):
            chosen = shuffled[at:at + batch]
            counts = begins[chosen + 1] - begins[chosen]
            own = np.repeat(begins[chosen] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            row, value = np.repeat(np.arange(len(chosen)), counts), values[own]
            used, name = np.unique(names[own], return_inverse=True)
            now = Features(row, name, value, len(chosen))
            machine = Machine(constant, table[0][used], table[1:][:, used])
            error = weight[chosen] * (probability(machine.margins(now)) - good[chosen]) / len(chosen)
            slopes = [np.bincount(name, error[row] * value, len(used))]
            for vector in machine.vectors:
                part = value * vector[name]
                others = np.bincount(row, part, len(chosen))[row] - part
                slopes.append(np.bincount(name, error[row] * value * others, len(used)))
            slope = np.stack(slopes) + 1e-6 * table[:, used]
            seen[:, used] += slope ** 2
            table[:, used] -= rate * slope / np.sqrt(seen[:, used])
            constant_seen += error.sum() ** 2
            constant -= rate * error.sum() / np.sqrt(constant_seen)
    return Machine(constant, table[0], table[1:])


def in_order(x: Features) -> Features:
    """The features text by text; not copied if they are already."""
    if (np.diff(x.rows) >= 0).all():
        return x
    order = np.argsort(x.rows, kind="stable")
    return Features(x.rows[order], x.names[order], x.values[order], x.texts)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_features(rows: DataFrame, describe: Callable[[pa.Array], Features], texts: int = TRAINING_TEXTS,
                      features: int = TRAINING_FEATURES) -> tuple[Features, pa.Array]:
    """The features and labels of at most ``texts`` rows of ``(doc_id, text, label)`` with at most
    ``features`` features together, the same in every run.

    The share to keep follows from the number of rows, so rows are thinned where they
    are read, and described there.  Whole texts are left out, by the hashes of their ids,
    when the features are too many; so the driver's memory has a bound however long texts are.
    """
    spark, total = rows.sparkSession, rows.count()
    place = F.xxhash64("doc_id")
    if total > texts:  # before rows are numbered, so that the texts left out are not read into the join
        rows = rows.where(F.pmod(place, F.lit(1 << 30)) < int((1 << 30) * 1.1 * texts / total))
    placed = rows.select(place.alias("place"), F.monotonically_increasing_id().alias("row"), "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = describe(batch["text"])
                order = np.argsort(x.rows, kind="stable")
                bounds = pa.array(np.append(0, np.cumsum(np.bincount(x.rows, minlength=x.texts))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["place"], batch["row"], pa.ListArray.from_arrays(bounds, pa.array(x.names[order], pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(x.values[order], pa.float32())), batch["label"]],
                    ["place", "row", "names", "values", "label"])

    scratch = new_scratch_dir(spark, "features")
    schema = f"place bigint, row bigint, names array<int>, values array<float>, label {rows.schema['label'].dataType.simpleString()}"
    placed.mapInArrow(run, schema).write.parquet(scratch)
    described = spark.read.schema(schema).parquet(scratch)
    sizes = described.select("place", "row", F.size("names").alias("size")).orderBy("place", "row").limit(texts).toArrow()
    kept = int(np.searchsorted(np.cumsum(np.asarray(sizes["size"]), dtype=np.int64), features, side="right"))
    if kept < sizes.num_rows or sizes.num_rows == texts:
        last = {c: sizes[c][max(kept, 1) - 1].as_py() for c in ("place", "row")}
        described = described.where((F.col("place") < last["place"]) | ((F.col("place") == last["place"]) & (F.col("row") <= last["row"])))
    found = described.orderBy("place", "row").select("names", "values", "label").toArrow().combine_chunks()
    if not found.num_rows:
        return Features(*(np.zeros(0, kind) for kind in (np.int32, np.int32, np.float32)), 0), pa.array([], pa.null())
    names, values, labels = (found[c].combine_chunks() for c in ("names", "values", "label"))
    owners = np.repeat(np.arange(found.num_rows, dtype=np.int32), np.asarray(pc.list_value_length(names)))
    return Features(owners, np.asarray(names.flatten()), np.asarray(values.flatten()), found.num_rows), labels


def train(documents: DataFrame, labels: DataFrame, label: str = "quality",
          texts: int = TRAINING_TEXTS) -> Machine:
    """Learns from up to ``texts`` labelled documents outside the held-out third."""
    labelled = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
                .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label")))
    x, good = training_features(documents.select("doc_id", "text").join(labelled, "doc_id"), describe, texts)
    return fit(x, np.asarray(good).astype(np.float64))


def scored(documents: DataFrame, machine: Machine) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is good, from 0 to 1.

    Null and empty texts are scored by their structure alone.  Every row is
    scored, also when a ``doc_id`` repeats or is null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = probability(shared.value.margins(describe(batch["text"])))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def good(documents: DataFrame, machine: Machine) -> DataFrame:
    """The documents, with all their columns, that score at least 0.5."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(shared.value.margins(describe(batch["text"])) >= 0))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents with a machine fitted to the labelled ones."""
    prepare(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    machine = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return scored(documents, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
