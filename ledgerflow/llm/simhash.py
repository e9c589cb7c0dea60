"""Near copies by SimHash fingerprints, found with covering masks.

A fingerprint is 64 bits, one per majority over the hashes of a text's
shingles.  Two texts are linked when their fingerprints differ in at most
``radius`` bits, and a class is everything reachable over such links.

To find links, every distinct fingerprint is looked up in several tables, each
of which sees only the bits that one mask keeps.  The masks are built so that
any ``radius`` bits are all hidden by at least one of them: bit i gets a code of
``radius + 1`` binary digits, and for each non-zero digit pattern v the mask v
keeps the bits whose code has an odd number of digits in common with v.  For
any ``radius`` codes some v is orthogonal to all of them.  So two fingerprints
within the radius meet in some table, without exception.

Copies of one fingerprint are merged before that.  The fingerprints that meet
in a table are compared in one task while they are few.  Fingerprints of a
larger meeting are linked through the points around them instead: two
fingerprints within the radius have a common point within half of it from
either, and no point has more than a fixed number of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerflow.llm.components import components
from ledgerflow.llm.session import prepare
from ledgerflow.session import new_scratch_dir

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Largest meeting of distinct fingerprints that one task compares.
COMPARED = 20_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one whole text; 0 if it has no word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) <= words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(found), SEED)]
    else:
        line = b" ".join(found)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = [0, *(ends[:-words] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[words - 1:].tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at:at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, print)``, the fingerprint as a signed 64-bit integer, and the columns to ``carry``."""
    rows = documents.select(F.col("doc_id").cast("bigint"), *carry, "text")
    kept = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found.view(np.int64))], [*kept, "print"])

    return rows.mapInArrow(run, rows.select(*kept).schema.add("print", LongType()))


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of which at least one hides any ``radius`` given bits, as signed integers."""
    patterns = range(1, 1 << (radius + 1))
    codes = [1 + i % len(patterns) for i in range(64)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2) for v in patterns]
    return [int(m) for m in np.array(masks, np.uint64).view(np.int64)]


def links_within(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the pairs within the radius connect, at most one per fingerprint."""
    rest, left, right = prints, [], []
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            one, front = front[0], front[1:]
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                front = np.concatenate([front, found])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def print_links(prints: DataFrame, radius: int = RADIUS, compared: int = COMPARED) -> DataFrame:
    """``(a, b)``: links between the distinct fingerprints of column ``print``.

    They connect exactly what all pairs within the radius connect.
    """
    masks = F.array(*map(F.lit, covering_masks(radius)))
    keyed = (prints.select("print", F.posexplode(masks).alias("mask", "bits"))
             .select("print", "mask", F.col("print").bitwiseAND(F.col("bits")).alias("kept")))
    meetings = keyed.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Every print comes back once per mask, which size estimates from the stored prints miss.
    # By them Spark would broadcast all of it.
    met = keyed.hint("merge").join(meetings, ["mask", "kept"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [links_within(np.asarray(own.values), radius) for own in batch["prints"]]
            left, right = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    few = (met.where(F.col("n") <= compared).groupBy("mask", "kept").agg(F.collect_list("print").alias("prints"))
           .select("prints").mapInArrow(compare, "a bigint, b bigint"))

    half = -(-radius // 2)
    flips = [sum(1 << i for i in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    around = F.array(*map(F.lit, np.array(flips, np.uint64).view(np.int64).tolist()))
    many = met.where(F.col("n") > compared).select("print").distinct()
    points = (many.select("print", F.explode(around).alias("flip"))
              .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("point"))
              .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
              .select("prints").mapInArrow(compare, "a bigint, b bigint"))
    return few.unionAll(points).distinct()


def near_copies(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS,
                compared: int = COMPARED, carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of each row, and the columns to ``carry``.

    ``component_id`` is the smallest ``doc_id`` of the class.  Null and empty texts
    have fingerprint 0 and are linked like any other.  Rows that repeat a
    ``doc_id`` are kept; a row without one gets the class of its fingerprint.
    """
    spark = documents.sparkSession
    scratch = new_scratch_dir(spark, "fingerprints")
    fingerprints(documents, words, carry).write.parquet(scratch)
    found = spark.read.parquet(scratch)
    classes = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    links = f"{scratch}-links"
    print_links(classes.select("print"), radius, compared).write.parquet(links)
    linked = components(spark.read.parquet(links))
    reached = (classes.join(linked.withColumnRenamed("node", "print"), "print", "left")
               .withColumn("component", F.coalesce("component", "print")))
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    # Spark splits a very large class in the join only if no aggregate feeds that join.
    smallest.write.parquet(f"{scratch}-classes")
    smallest = spark.read.schema(smallest.schema).parquet(f"{scratch}-classes")
    named = reached.join(smallest, "component").select("print", "component_id")
    # Carried columns can be far longer than their compressed files, so Spark must not broadcast these rows.
    return found.hint("merge").join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", *carry)


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    prepare(spark)
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
