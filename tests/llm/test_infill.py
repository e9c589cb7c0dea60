import hashlib
import random
import re

from ledgerflow.llm import infill
from ledgerflow.llm.infill import Choices


def plain_output(doc_id, text, choices=Choices()):
    """The transformation stated text by text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{choices.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= choices.cut_share:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < choices.suffix_first_share:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_rows():
    rng = random.Random(11)
    parts = ["one line\n", "\n", "é中\U0001f600\n", "no end", " ", "<", "P>", "\r\n", "a" * 40 + "\n"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))) for i in range(400)]
    return rows + [(900, None), (901, ""), (902, "\n"), (903, "has <S> inside\nand more\n"), (None, "x\ny\nz"),
                   (3, rows[3][1]), (904, "long line\n" * 200_000)]


def test_outputs_and_restored_texts(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, output string")
    for choices, batch_bytes in ((Choices(), 1 << 23), (Choices(5, 60, 20), 300)):
        found = infill.restored(infill.reordered(documents, choices, batch_bytes), batch_bytes).collect()
        got = sorted(((r.doc_id, r.text, (r.n, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in found), key=str)
        assert got == sorted(((i, t or "", plain_output(i, t, choices)) for i, t in rows), key=str)
        assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert infill.restored(infill.reordered(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0
