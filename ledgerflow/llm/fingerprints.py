"""Fingerprints of documents that tell how alike two texts are.

The terms of a text are its pairs of neighbouring words.  Each is hashed to as many
signed bits as the fingerprint has, and votes on them with the length of its first
word as its weight, as long words tell more.  The fingerprint keeps the sign of
every sum.  The share of bits in which two fingerprints differ grows with the angle
between the weighted terms of their texts, so it gives back their cosine.

Fingerprints within a radius are found in permuted tables: the bits are cut into a
few more blocks than the radius, so some blocks of two such fingerprints are equal.
There is a table for every choice of blocks, looked up by their bits.

All of this is built-in Spark expressions, and a text is shuffled once at most.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare

BITS = 128
_LANES = 0x0000_0001_0000_0001  # two counters of 32 bits in one number
_FIRST = -(1 << 63)  # stands for a missing id
#: Ranges of ids for each shuffle partition; many small ones even out how full partitions are.
_RANGES = 8


def signed_votes(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``(*keys, high, low)``: the two halves of the fingerprint of column ``text``.

    ``keys`` must tell rows apart.  A text without words has fingerprint 0.
    """
    words = texts.select(*keys, F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+").alias("_word"))
    pairs = words.withColumn("_then", F.slice("_word", F.lit(2), F.size("_word")))
    terms = pairs.select(*keys, F.explode(F.arrays_zip("_word", "_then")).alias("_t")).select(
        *keys, F.char_length("_t._word").cast("bigint").alias("_weight"),
        *[F.xxhash64(F.lit(half), "_t._word", "_t._then").alias(f"_h{half}") for half in (0, 1)])

    # The weights of a text add up to less than its length, so no counter overflows into the next.
    votes = {f"_v{half}_{k}": F.shiftrightunsigned(f"_h{half}", k).bitwiseAND(F.lit(_LANES)) * F.col("_weight")
             for half in (0, 1) for k in range(32)}
    sums = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *[F.sum(v).alias(name) for name, v in votes.items()])

    def half_print(half: int) -> Column:
        bits = F.lit(0).cast("bigint")
        for k in range(32):
            both = F.col(f"_v{half}_{k}")
            for ones, place in ((both.bitwiseAND(F.lit(0xFFFF_FFFF)), k), (F.shiftrightunsigned(both, 32), k + 32)):
                bits = bits.bitwiseOR(F.shiftleft((2 * ones > F.col("_all")).cast("bigint"), place))
        return bits

    return sums.select(*keys, half_print(0).alias("high"), half_print(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (high, low)]))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def likeness(bits: Column) -> Column:
    """The cosine, from 0 to 1, of two texts whose fingerprints differ in so many bits."""
    return F.when(bits == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.cos(bits * (math.pi / BITS))))


def _range_of(place: Column, bounds: list[int]) -> Column:
    """The number of ``bounds``, in ascending order, that are below ``place``, by two short searches."""
    side = math.isqrt(len(bounds)) + 1
    groups = [bounds[i:i + side] for i in range(0, len(bounds), side)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: b < place))

    group = below(F.array(*[F.lit(g[-1]).cast("bigint") for g in groups]))
    lists = F.array(*[F.array(*[F.lit(b).cast("bigint") for b in g]) for g in groups])
    return group * side + F.when(group < len(groups), below(F.get(lists, group))).otherwise(0)


def in_turn(documents: DataFrame) -> DataFrame:
    """The documents in ranges of descending ids, each range with the document after it.

    Adds ``range``, ``turn`` (the place in the range), ``own`` (false for the document that
    only follows the range) and ``next_text``.  The first document follows the last.
    Rows that share a ``doc_id`` come in descending order of their text, and rows
    without one after all others.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(_FIRST))
    ranges = _RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    guess = rows.agg(F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    guess = sorted(set(guess or [0]))
    # The ranges are as even as the guess; where each really ends is read from the ids.
    ends = sorted(r[0] for r in rows.groupBy(_range_of(place, guess)).agg(F.max(place).alias("end")).select("end").collect())
    if not ends:
        ends = [0]
    number = _range_of(place, ends)
    ended = F.element_at(F.array(*[F.lit(e).cast("bigint") for e in ends]), F.col("_range") + 1) == place
    once = F.struct(F.col("_range").alias("range"), F.lit(True).alias("own"))
    again = F.struct(((F.col("_range") + 1) % len(ends)).alias("range"), F.lit(False).alias("own"))
    dealt = (rows.withColumn("_range", number)
             .select("doc_id", "text", F.explode(F.when(ended, F.array(once, again)).otherwise(F.array(once))).alias("_r"))
             .select("_r.range", "_r.own", "doc_id", "text"))
    order = Window.partitionBy("range").orderBy(F.col("own").desc(), place.desc(), F.col("text").desc())
    return dealt.select("*", F.row_number().over(order).alias("turn"), F.lead("text").over(order).alias("next_text"))


def fingerprints(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, high, low)`` of every distinct pair of id and text.

    Null and empty texts have fingerprint 0.  Other columns are not read.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return signed_votes(rows.withColumn("text_sha256", F.sha2("text", 256)).distinct(), ["doc_id", "text_sha256"], "text")


def within(queries: DataFrame, prints: DataFrame, radius: int, equal_blocks: int = 2) -> DataFrame:
    """``(high, low, near_high, near_low, bits)``: for each distinct fingerprint of ``queries``
    all distinct ones of ``prints`` that differ in at most ``radius`` bits.

    ``equal_blocks`` of the ``radius + equal_blocks`` blocks are looked up together: more
    make more tables, of which each compares fewer fingerprints.
    """
    count = radius + equal_blocks
    edges = [BITS * i // count for i in range(count + 1)]
    blocks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(count)]

    def signed(mask: int) -> Column:
        mask &= (1 << 64) - 1
        return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")

    masks = F.array(*[F.struct(signed(sum(kept) >> 64).alias("high"), signed(sum(kept)).alias("low"))
                      for kept in combinations(blocks, equal_blocks)])

    def tables(frame: DataFrame) -> DataFrame:
        rows = frame.select("high", "low").distinct().select("high", "low", F.posexplode(masks).alias("table", "_m"))
        return rows.select("high", "low", "table", F.col("high").bitwiseAND(F.col("_m.high")).alias("_a"),
                           F.col("low").bitwiseAND(F.col("_m.low")).alias("_b"))

    others = tables(prints).withColumnsRenamed({"high": "near_high", "low": "near_low"})
    bits = distance(*map(F.col, ("high", "low", "near_high", "near_low")))
    return (tables(queries).join(others, ["table", "_a", "_b"]).select("high", "low", "near_high", "near_low", bits.alias("bits"))
            .where(F.col("bits") <= radius).distinct())


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit that replaces the last third of each text.

    The end of every text gives way to the beginning of the next document's, and its
    fingerprint is compared with that of the edited text and with the next document's.
    """
    rows = in_turn(documents)
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    keys = ["range", "turn", "own", "doc_id", "n_chars", "edited_sha256"]
    texts = (rows.select("range", "turn", "own", "doc_id", size.cast("bigint").alias("n_chars"), "text", edited.alias("_edited"))
             .withColumn("edited_sha256", F.sha2("_edited", 256))
             .select(*keys, F.explode(F.array(F.struct(F.lit(False).alias("edited"), F.col("text").alias("text")),
                                              F.struct(F.lit(True).alias("edited"), F.col("_edited").alias("text")))).alias("_t"))
             .select(*keys, "_t.edited", "_t.text"))
    # The rows of a range stay where they are from here on.
    prints = signed_votes(texts, [*keys, "edited"], "text").groupBy(*keys).agg(*[
        F.max(F.when(F.col("edited") == which, F.col(half))).alias(f"{name}{half}")
        for which, name in ((False, ""), (True, "edited_")) for half in ("high", "low")])
    order = Window.partitionBy("range").orderBy("turn")
    found = prints.select("*", *[F.lead(half).over(order).alias(f"next_{half}") for half in ("high", "low")]).where("own")

    def like(other: str) -> Column:
        return likeness(distance(*map(F.col, ("high", "low", f"{other}_high", f"{other}_low"))))

    return found.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("high"), F.col("low")).alias("fingerprint"),
                        as_text(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
                        like("edited").alias("near_edited"), like("next").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit."""
    prepare(spark)
    return edited_likeness(spark.read.parquet(f"{tables_dir}/documents.parquet"))
