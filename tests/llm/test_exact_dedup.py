import hashlib
import re

from ledgerflow.llm import exact_dedup

TEXTS = [(5, "a b"), (3, "a \t\n b"), (9, "a  b "), (8, None), (1, ""), (7, "  "), (4, "x" * 200_000), (2, "x" * 200_000),
         (6, "a\xa0b"), (6, "other"), (3, "a b"), (None, "a b"), (None, "alone"), (10, "one more"), (11, "and more")]


def expected():
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    return sorted((str(i), str(min((x for x in own if x is not None), default=None)), len(own),
                   hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for i in own)


def summary(frame):
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in frame.collect())


def written(spark, folder, rows):
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, file string").repartition(3).write.mode(
        "append").parquet(folder)
    return spark.read.parquet(folder)


def test_copies_have_the_smallest_id_and_one_row_stays(spark, scratch):
    found = exact_dedup.exact_copies(written(spark, f"{scratch}/docs", TEXTS), files_per_trigger=1)
    assert summary(found) == expected()
    assert found.where("kept").count() == len({t for _, _, _, t in expected()})


def test_equal_digests_of_different_texts_are_told_apart(spark, scratch):
    # Four bits of digest make most of the texts clash.
    found = exact_dedup.exact_copies(written(spark, f"{scratch}/docs", TEXTS), digest_bits=4)
    assert summary(found) == expected()
    assert found.where("kept").count() == len({t for _, _, _, t in expected()})


def test_no_documents(spark, scratch):
    assert exact_dedup.exact_copies(written(spark, f"{scratch}/docs", [])).count() == 0


def test_later_arrivals_are_compared_with_earlier_texts_in_full(spark, tmp_path):
    """With a digest of four bits nearly all texts are hits."""
    for part, first in (("a", 0), ("b", 30)):
        rows = [(first + i, f"text number {(first + i) % 40}") for i in range(30)]
        spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/{part}")
        found = exact_dedup.exact_copies(spark.read.parquet(f"{tmp_path}/{part}"), f"{tmp_path}/seen", digest_bits=4).collect()
    assert len(found) == 60
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        i: (i % 40, 2 if i % 40 < 20 else 1, i < 40) for i in range(60)}
