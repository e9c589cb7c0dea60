import random
import re
import zlib
from collections import Counter

import pytest

from ledgerflow.llm import spelling


def one_apart(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def plain_groups(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def made_up_words(seed, size):
    """Words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(size)}
    return {w: 5 * 6 ** rng.randint(0, 5) + rng.randint(0, 3) for w in words}


@pytest.mark.parametrize("block_words", [60_000, 40])  # the second splits most meetings
def test_groups_equal_those_of_all_pairs(spark, block_words):
    counts = made_up_words(3, 700) | {"x" * 5000: 9, "x" * 5001: 90}
    found = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n bigint"), block_words=block_words)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == plain_groups(counts)


def test_words_are_counted_as_defined(spark):
    rng = random.Random(8)
    words = ["Reason", "réasons", "ÉTERNAL", "seasoning", "tiny", "naïvetés"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(300)) + f"-{i}_under_") for i in range(40)]
    rows += [(90, None), (91, ""), (None, "Reason " * 9), (1, rows[1][1]), (92, "\U0001f600 " + "seasoning\n" * 3000)]
    frame = spark.createDataFrame([(*r, "clash", 7) for r in rows], "doc_id bigint, text string, word string, n int")
    assert {r.word: r.n for r in spelling.counted_words(frame).collect()} == plain_counts(rows)


def test_no_words(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert spelling.variant_groups(spelling.counted_words(empty)).count() == 0
