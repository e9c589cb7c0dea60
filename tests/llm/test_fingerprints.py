import hashlib
import random

from ledgerflow.llm import fingerprints as fp


def made_up_texts(seed, count):
    rng = random.Random(seed)
    words = [f"word{i}é" for i in range(3000)]
    return [" ".join(rng.choices(words, k=rng.randint(150, 400))) for _ in range(count)]


def edited(text, following):
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def test_edited_texts_stay_near_and_other_texts_do_not(spark):
    texts = made_up_texts(5, 300)
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(2000, None), (2001, ""), (2002, "ab"), (2003, "\U0001f600\n" * 40), (-7, texts[4])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, range string").repartition(5)
    found = {r.doc_id: r for r in fp.edited_likeness(frame).collect()}
    assert len(found) == len(rows)
    ordered, alike = sorted(rows, reverse=True), []
    for (doc_id, text), (following, next_text) in zip(ordered, ordered[1:] + ordered[:1]):
        r = found[doc_id]
        assert r.n_chars == len(text or "")
        assert r.edited_sha256 == hashlib.sha256(edited(text or "", next_text or "").encode()).hexdigest()
        if doc_id < 2000 and following < 2000:
            assert r.near_edited > r.near_next
            alike.append((r.near_edited, r.near_next))
    # Two thirds of an edited text stay; the next text shares nothing but single words.
    kept, other = (sum(side) / len(alike) for side in zip(*alike))
    assert abs(kept - 2 / 3) < 0.05 and other < 0.1
    assert found[-7].fingerprint == found[12].fingerprint and found[2000].fingerprint == "0" * 32


def test_repeated_and_missing_ids_and_a_single_document(spark):
    rows = [(5, "b"), (5, "a"), (None, "n"), (None, None), (9, "z" * 9)]
    found = fp.edited_likeness(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    order = [(9, "z" * 9), (5, "b"), (5, "a"), (None, "n"), (None, "")]
    expected = [(i, len(t), hashlib.sha256(edited(t, n).encode()).hexdigest()) for (i, t), (_, n) in zip(order, order[1:] + order[:1])]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in found)
    one = fp.edited_likeness(spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")).first()
    assert one.near_next == 1.0
    assert fp.edited_likeness(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(128) for _ in range(40)]
    for base in prints[:40]:
        for _ in range(6):
            prints.append(base ^ sum(1 << b for b in rng.sample(range(128), rng.randint(1, 8))))

    def halves(p):
        return [h - (1 << 64) if h >> 63 else h for h in (p >> 64, p & (1 << 64) - 1)]

    frame = spark.createDataFrame([halves(p) for p in prints + prints[:3]], "high bigint, low bigint")
    found = fp.within(frame.limit(60), frame, 5)
    expected = {(*halves(a), *halves(b), (a ^ b).bit_count()) for a in prints[:60] for b in prints if (a ^ b).bit_count() <= 5}
    assert {tuple(r) for r in found.collect()} == expected


def test_the_plan_has_no_python_and_moves_texts_once(spark):
    frame = spark.createDataFrame([(i, f"a b {i}") for i in range(50)], "doc_id bigint, text string")
    plan = fp.edited_likeness(frame)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
