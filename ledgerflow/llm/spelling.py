"""Spelling variants: words that differ from another by one letter.

Two words that differ by one inserted, deleted or replaced letter agree on the
first or on the last half of the shorter one.  So words are dealt out by each of
their halves, and those that share one meet in the same block of words.

A block is searched through the suffixes of its words.  The words are laid out
with a delimiter between them and every suffix gets a rank; all suffixes that begin
with the same letters have neighbouring ranks, and one lookup tells how such an
interval shrinks when a letter is put in front.  The search for a word starts at the
delimiter after it, follows one half letter by letter, and allows one error in the
other half.  A second index over the reversed words serves the other direction.

Each word then points to its most frequent near word, if that is far more frequent,
and these pointers lead to the root of its variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.session import prepare
from ledgerflow.session import new_scratch_dir

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of a near word that occurs this many times as often.
FREQUENCY_RATIO = 5
#: One word in so many loses a letter before it is counted.
MISSPELT = 199
#: Words that one index holds at most.
BLOCK_WORDS = 60_000
_SEARCHED = 1 << 13


class SuffixRanks:
    """The suffix ranks of a list of distinct words, searched from their last letters on."""

    def __init__(self, letters: np.ndarray, bounds: np.ndarray):
        """``letters`` are numbers from 1 on; word i has those from ``bounds[i]`` to ``bounds[i + 1]``."""
        count = len(bounds) - 1
        size = len(letters) + count + 1
        text = np.zeros(size, np.int64)
        text[np.arange(len(letters)) + np.repeat(np.arange(1, count + 1), np.diff(bounds))] = letters
        breaks = text == 0
        # Every delimiter has a rank of its own, so no comparison of suffixes goes past one.
        rank, reach = np.where(breaks, np.cumsum(breaks) - 1, text + count), 1
        while True:
            following = np.zeros(size, np.int64)
            following[:-reach] = rank[reach:] + 1
            key = rank * (size + int(text.max(initial=0)) + 2) + following
            order = np.argsort(key)
            steps = np.diff(key[order]) != 0
            rank[order] = np.concatenate([[0], np.cumsum(steps)])
            if steps.all():
                break
            reach *= 2
        before = text[order - 1]  # the letter in front of each suffix
        self.size, self.words, self.letters = size, count, np.unique(letters)
        rows = np.argsort(before, kind="stable")
        self._fronts = before[rows] * size + rows
        starts = rows[:count + 1]  # suffixes with a delimiter in front are whole words
        self._word = np.cumsum(breaks)[order[starts]] - 1

    def extended(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals after putting a letter in front of each."""
        first = letter * self.size
        return np.searchsorted(self._fronts, first + low), np.searchsorted(self._fronts, first + high)

    def near(self, letters: np.ndarray, begins: np.ndarray, ends: np.ndarray,
             exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, word)``: the words that a query becomes by one replaced or
        inserted letter in front of its last ``exact`` letters."""
        queries, at = np.arange(len(begins)), ends.copy()
        low, high = np.zeros(len(begins), np.int64), np.full(len(begins), self.words + 1)
        for step in range(int(exact.max(initial=0))):
            on = np.flatnonzero(exact > step)
            at[on] -= 1
            low[on], high[on] = self.extended(low[on], high[on], letters[at[on]])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        erred = np.zeros((4, 0), np.int64)  # query, letters left, low, high after the one error
        while len(queries) or erred.size:
            # What has had its error goes on with the query's own letters, up to the start of a word.
            whole = erred[1] == begins[erred[0]]
            first, last = self.extended(*erred[2:, whole], np.zeros(int(whole.sum()), np.int64))
            hit = last > first
            found.append((erred[0, whole][hit], self._word[first[hit]]))
            erred = erred[:, ~whole]
            erred[1] -= 1
            erred[2:] = self.extended(erred[2], erred[3], letters[erred[1]])

            some = high > low
            queries, at, low, high = queries[some], at[some], low[some], high[some]
            # One error here: any letter is put in front, instead of the query's own or besides it.
            each = np.repeat(np.arange(len(queries)), len(self.letters))
            letter = np.tile(self.letters, len(queries))
            new = np.stack([queries[each], at[each], *self.extended(low[each], high[each], letter)])
            more = at > begins[queries]
            own = np.where(more, letters[np.maximum(at - 1, 0)], 0)
            replaced = new[:, more[each] & (letter != own[each])]
            replaced[1] -= 1
            erred = np.concatenate([erred, new, replaced], axis=1)
            erred = erred[:, erred[3] > erred[2]]
            queries, at = queries[more], at[more] - 1
            low, high = self.extended(low[more], high[more], own[more])
        return tuple(np.concatenate(side) for side in zip(*found))


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words one after the other, and the bounds of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return points, np.concatenate([[0], np.cumsum(sizes)])


def near_in_block(held: list[str], asked: list[str], backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)``: ``asked[i]`` becomes ``held[j]`` by one replaced or inserted letter
    outside its last half, or its first half if ``backwards``."""
    if backwards:
        held, asked = [w[::-1] for w in held], [w[::-1] for w in asked]
    (own, own_bounds), (letters, bounds) = letters_of(held), letters_of(asked)
    _, dense = np.unique(np.concatenate([own, letters]), return_inverse=True)
    ranks, letters = SuffixRanks(dense[:len(own)] + 1, own_bounds), dense[len(own):] + 1
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(asked), _SEARCHED):
        begins, ends = bounds[:-1][at:at + _SEARCHED], bounds[1:][at:at + _SEARCHED]
        queries, words = ranks.near(letters, begins, ends, (ends - begins) // 2)
        found.append((queries + at, words))
    return tuple(np.concatenate(side) for side in zip(*found))


def _meetings(words: DataFrame, block_words: int) -> DataFrame:
    """Every word with the halves by which it meets others: ``backwards, place, word, n, held, asks``.

    A word asks for words of its own length and for longer ones, so it is also held
    for words one letter shorter.  A half that more than ``block_words`` words share is
    dealt out in a square: each part of its words is held against each part that asks.
    """
    size = F.char_length("word")
    halves = F.array(*[
        F.struct(F.lit(back).alias("backwards"), F.xxhash64(length, cut(F.floor(length / 2).cast("int"))).alias("half"),
                 F.lit(asks).alias("asks"))
        for asks, length in ((True, size), (False, size - 1))
        for back, cut in ((True, lambda k: F.left("word", k)), (False, lambda k: F.right("word", k)))])
    keyed = words.select("word", "n", F.explode(halves).alias("_h")).select("word", "n", "_h.*")
    crowded = (keyed.groupBy("backwards", "half").agg(F.ceil(F.count(F.lit(1)) / block_words).cast("int").alias("parts"))
               .where("parts > 1"))

    def cell(held: Column, asking: Column, is_held: bool, asks: Column) -> Column:
        return F.struct((held * F.col("parts") + asking).alias("cell"), F.lit(is_held).alias("held"), asks.alias("asks"))

    own, parts = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = F.concat(F.transform(parts, lambda p: cell(own, p, True, F.lit(False))),
                     F.when(F.col("asks"), F.transform(parts, lambda p: cell(p, own, False, F.lit(True))))
                     .otherwise(F.array()))
    once = F.array(F.struct(F.lit(0).alias("cell"), F.lit(True).alias("held"), F.col("asks")))
    return (keyed.join(crowded, ["backwards", "half"], "left")
            .select("backwards", "half", "word", "n", F.explode(F.when(F.col("parts").isNull(), once).otherwise(dealt)).alias("_c"))
            .select("backwards", F.xxhash64("half", "_c.cell").alias("place"), "word", "n", "_c.held", "_c.asks"))


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, near, near_n)``: every pair of distinct ``words`` that differ by one letter,
    in both directions; a pair may come more than once.  ``words`` has ``word`` and ``n``."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Runs of whole meetings, of about ``block_words`` rows."""
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            if sum(b.num_rows for b in kept) >= block_words:
                rows = pa.Table.from_batches(kept).combine_chunks()
                place = np.asarray(rows["place"])
                changes = np.flatnonzero(np.diff(place))
                if len(changes):
                    yield rows.slice(0, changes[-1] + 1)
                    rows = rows.slice(changes[-1] + 1)
                kept = rows.to_batches()
        if kept:
            yield pa.Table.from_batches(kept)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            for backwards in (False, True):
                own = rows.filter(pc.equal(rows["backwards"], backwards)).select(["word", "n", "held", "asks"])
                held, asked = (own.filter(own[role]).group_by("word").aggregate([("n", "max")]) for role in ("held", "asks"))
                if not held.num_rows or not asked.num_rows:
                    continue
                i, j = near_in_block(held["word"].to_pylist(), asked["word"].to_pylist(), backwards)
                a, b = asked.take(pa.array(i)).combine_chunks(), held.take(pa.array(j)).combine_chunks()
                for word, near in ((a, b), (b, a)):
                    yield from pa.table({"word": word["word"], "near": near["word"], "near_n": near["n_max"]}).to_batches()

    return (_meetings(words, block_words).repartition("backwards", "place").sortWithinPartitions("backwards", "place")
            .mapInArrow(search, "word string, near string, near_n bigint"))


def counted_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                  misspelt: int = MISSPELT) -> DataFrame:
    """``(word, n)``: the words of all texts with A to Z in lower case.

    One occurrence in ``misspelt``, picked by a checksum of the ``doc_id`` and the word,
    loses a letter first, as if it had been mistyped.  A document without an id
    counts like one whose id is the empty text; a null text has no words.
    """
    runs = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"),
                            F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("_run"))
    plain = F.translate("_run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lowered = runs.where(F.char_length("_run") >= min_letters).select("_id", plain.alias("_run"))
    pick = F.crc32(F.concat("_id", F.lit(":"), "_run").cast("binary"))
    lost = (F.col("_pick") % F.char_length("_run")).cast("int")
    typed = F.when(F.col("_pick") % misspelt == 0,
                   F.concat(F.substring("_run", F.lit(1), lost), F.substring("_run", lost + 2, F.char_length("_run"))))
    return (lowered.withColumn("_pick", pick).select(F.coalesce(typed, "_run").alias("word"))
            .where(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the pointers ``(word, form)`` of each word end.

    Every round doubles the distance that is followed, and is written to the shared
    folder.  The pointers must not run in a circle; each leads to a more frequent word.
    """
    spark, scratch, number = forms.sparkSession, new_scratch_dir(forms.sparkSession, "roots"), 0
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now.write.parquet(f"{scratch}/{number}")
        now = spark.read.schema("word string, root string").parquet(f"{scratch}/{number}")
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        now = now.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        number += 1


def variant_groups(words: DataFrame, ratio: int = FREQUENCY_RATIO, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of the distinct ``words`` with their count ``n``.

    ``form`` is the near word that occurs most often, the first in code-point order
    of equals, if it occurs at least ``ratio`` times as often as the word; ``root`` is
    where the forms lead.  A null word is left out; no words give no rows.
    """
    spark, scratch = words.sparkSession, new_scratch_dir(words.sparkSession, "words")
    words.where("word IS NOT NULL").select("word", F.col("n").cast("bigint").alias("n")).write.parquet(f"{scratch}/words")
    words = spark.read.schema("word string, n bigint").parquet(f"{scratch}/words")
    best = (near_words(words, block_words).groupBy("word")
            .agg(F.size(F.collect_set("near")).cast("bigint").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    often = -F.col("best.less") >= ratio * F.col("n")
    (words.join(best, "word", "left")
     .select("word", F.when(often, F.col("best.near")).alias("form"), "n",
             F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(often, -F.col("best.less")).alias("form_n"))
     .write.parquet(f"{scratch}/forms"))
    found = spark.read.schema("word string, form string, n bigint, n_near bigint, form_n bigint").parquet(f"{scratch}/forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    prepare(spark)
    return variant_groups(counted_words(spark.read.parquet(f"{tables_dir}/documents.parquet")))
