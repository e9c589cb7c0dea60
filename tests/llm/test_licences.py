import math
import re
from collections import Counter

from ledgerflow.llm import licences


def brute_force(path, text):
    """The best cosine over all lines, sentences and the whole text."""
    words, weights, unknown = licences.word_weights(licences.TEMPLATES)
    best = None
    for line in [text, *text.split("\n"), *re.split(r"(?<=[.!?])\s+", text)]:
        own = {w: n * weights.get(w, unknown) for w, n in Counter(re.findall("[a-z0-9]+", line.lower())).items()}
        for (name, _), t in zip(licences.TEMPLATES, words):
            other = {w: n * weights[w] for w, n in t.items()}
            size = math.sqrt(sum(x * x for x in own.values()) * sum(x * x for x in other.values()))
            score = sum(x * other.get(w, 0) for w, x in own.items()) / size if size else 0
            if score >= licences.THRESHOLD and (best is None or (-round(score, 9), name) < best):
                best = (-round(score, 9), name)
    return best and best[1]


def test_own_and_inherited_licences(spark):
    files = {
        "LICENSE": "Released under the MIT License.", "a/LICENSE.txt": "x\nLicensed under the Apache License, Version 2.0.\ny",
        "a/b/one.c": "no statement here", "a/b/two.c": "int x;\n/* Licensed under CC BY-NC 4.0. */", "c/d/e.c": "plain",
        "top.c": "", "a/b/c/COPYING": "nothing known", "a/b/c/f.c": "the the of under this", "ab/x.c": "text",
        "z.txt": "This work is licensed under the GNU General Public License, version 3.", "y.txt": "license " * 40_000,
        "w.txt": "Licensed under CC BY 4.0.", "v.txt": "licensed under version", "u.txt": "All public software is free.",
    }
    rows = [(p, t, "clash", i) for i, (p, t) in enumerate(files.items())] + [("a/n.c", None, "x", 50), (None, "x", "x", 51),
                                                                             ("top.c", "", "x", 52)]
    found = licences.file_licences(spark.createDataFrame(rows, "path string, text string, licence string, doc_id int")).collect()
    assert len(found) == len(rows)
    for r in (r for r in found if r.path in files):
        own = brute_force(r.path, files[r.path])
        expected = own or ("Apache-2.0" if r.path.startswith("a/") else "MIT")
        assert (r.licence, r.score is None) == (expected, own is None), r
    by_id = {r.doc_id: r for r in found}
    assert by_id[50].licence == "Apache-2.0" and by_id[50].licence_directory == "a" and by_id[51].licence is None


GPL_NOTICE = """#!/usr/bin/env python
# Copyright (C) 2020 A. Writer
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
import os
"""


def test_short_and_wrapped_statements(spark):
    files = {"a.txt": ("CC BY-SA 4.0", "CC-BY-SA-4.0"), "b.txt": ("intro\nReleased under MIT.\nmore", "MIT"),
             "c.txt": ("Apache 2.0", "Apache-2.0"), "d.py": (GPL_NOTICE, "GPL-3.0")}
    found = licences.own_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string"))
    assert {r.path: r.licence for r in found.collect()} == {p: name for p, (_, name) in files.items()}


def test_full_texts_in_licence_files(spark):
    owner = "Copyright (c) 2019-2021 A. Writer and others\nAll rights reserved.\n\n"
    files = [(f"{name}/LICENSE", owner + text) for name, text in licences.full_texts()]
    found = licences.own_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {f"{name}/LICENSE": name for name, _ in licences.full_texts()}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "AGPL-3.0"} <= {r.licence for r in found}


def test_no_files(spark):
    assert licences.file_licences(spark.createDataFrame([], "path string, text string")).count() == 0
