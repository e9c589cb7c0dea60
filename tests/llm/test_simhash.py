import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import simhash
from ledgerflow.llm.components import components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints):
    """Smallest member of each class, comparing all pairs."""
    found = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (a ^ b).bit_count() <= 4 and found[a] != found[b]:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    return found


def test_fingerprints_follow_their_definition():
    for text in ["", None, "One", "a B c", "a b c d", "É x\ty\x0bz É x y z w", "w " * 900, "a\xa0b c d e f"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_some_mask_hides_any_four_bits():
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks(4)]
    rng = random.Random(3)
    for bits in [rng.sample(range(64), 4) for _ in range(20_000)]:
        assert any(not m & sum(1 << b for b in bits) for m in masks)


def made_up_prints(seed, groups=25, size=12):
    """Fingerprints in chains of small steps, which link only through each other."""
    rng = random.Random(seed)
    prints = set()
    for _ in range(groups):
        now = rng.getrandbits(64)
        for _ in range(size):
            prints.add(now)
            for b in rng.sample(range(64), rng.randint(1, 6)):
                now ^= 1 << b
    return sorted(prints)


def test_links_connect_what_all_pairs_connect(spark):
    prints = made_up_prints(4)
    expected = plain_classes(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "print bigint")
    for compared in (20_000, 3):  # the second sends most meetings to the points around
        found = {r.node: r.component for r in components(simhash.print_links(frame, 4, compared)).collect()}
        same = {(found.get(a, a) == found.get(b, b)) == (expected[x] == expected[y])
                for (a, x), (b, y) in combinations(zip(signed, prints), 2)}
        assert same == {True}


def test_masked_prints_are_not_broadcast(spark, tmp_path, capsys):
    """Their files are small, but each print comes back once per mask."""
    spark.range(5000).select(F.xxhash64("id").alias("print")).write.parquet(f"{tmp_path}/prints")
    simhash.print_links(spark.read.parquet(f"{tmp_path}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_carried_columns_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(50).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"),
                           F.lit("a long file name " * 50).alias("name")).write.parquet(f"{tmp_path}/documents")
    simhash.near_copies(spark.read.parquet(f"{tmp_path}/documents"), carry=["name"]).explain()
    last_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "SortMergeJoin" in last_join


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 500), (700, 600), (600, 700), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(201)} | {600: 600, 700: 600}


def test_near_copies_of_odd_rows(spark):
    base = [f"word{i}" for i in range(400)]
    texts = {9: " ".join(base), 4: " ".join(base[:200] + ["other"] + base[201:]), 7: "a quite different text " * 5,
             5: None, 3: "", 2: " ".join(base).upper()}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(9, texts[9], "x"), (None, texts[7], "x")]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string, print string")).collect()
    assert len(found) == len(rows)
    expected = plain_classes(sorted({plain_fingerprint(t) for t in texts.values()}))
    for r in found:
        text = texts[7] if r.doc_id is None else texts[r.doc_id]
        assert r.fingerprint == f"{plain_fingerprint(text):016x}"
        assert r.component_id == min(i for i, t in texts.items()
                                     if expected[plain_fingerprint(t)] == expected[plain_fingerprint(text)])


def test_no_documents(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
