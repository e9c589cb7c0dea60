"""The licence of every file: its own statement, or that of the nearest directory.

Every line, sentence and paragraph of a file is compared with known licence
statements by the cosine of their weighted words, where words that few
statements share weigh most.  Lines of a paragraph are joined, so a notice may be
wrapped.  The whole text of a licence file (``LICENSE``, ``COPYING`` and the like) is
also compared with the full licence texts; a match there counts before any
statement, as licences quote each other.  A file without a statement of its own
takes the licence of the licence file in the nearest directory above it, found by
joining directories on their paths.

To reach a cosine, a text must hold one of a few heavy words of the statement.
Texts without any of these are left out early, which loses no match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_scratch_dir

#: Licence names and statements that announce them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See the LICENSE file in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights. CC0 1.0."),
]
THRESHOLD = 0.75
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
_WORD = "[a-z0-9]+"
#: A copyright line stands for itself; it is no part of the notice next to it.
_OWNER = r"(?m)^([^a-z0-9\n]*(?:copyright|\(c\)|©)[^\n]*)$"
#: Between paragraphs: lines without a letter or digit, as in a comment.
_GAP = r"\n[^a-z0-9]*\n"
_SENTENCE_END = r"(?<=[.!?])\s+"
#: Words of any text; they count little.
COMMON = set("a all and any are as at be by can for from have if in is it may not of on or other so that the these this "
             "to use was with work you 0 1 2 3 4".split())


@lru_cache(maxsize=1)
def full_texts() -> list[tuple[str, str]]:
    """Whole licences by name.

    Those that differ from another by little more than their name are made from it.
    """
    found = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8").lower()
             for file in package_files("ledgerflow.llm").joinpath("licence_texts").iterdir() if file.name.endswith(".txt")}
    found["AGPL-3.0"] = re.sub(r"gnu\s+general", "gnu affero general", found["GPL-3.0"])
    found["CC-BY-4.0"] = found["CC-BY-SA-4.0"].replace("sharealike", "")
    found["CC-BY-NC-4.0"] = found["CC-BY-SA-4.0"].replace("sharealike", "noncommercial")
    return sorted((name, re.sub(_OWNER, "", text)) for name, text in found.items())


def word_weights(templates: Sequence[tuple[str, str]]) -> tuple[list[Counter], dict[str, float], float]:
    """Words of each template, the weight of each word, and that of unknown words."""
    words = [Counter(re.findall(_WORD, text.lower())) for _, text in templates]
    spread = Counter(w for own in words for w in own)
    weights = {w: math.log((1 + len(words)) / n) * (0.2 if w in COMMON else 1) for w, n in spread.items()}
    return words, weights, math.log(1 + len(words))


def needed_words(templates: Sequence[tuple[str, str]], threshold: float) -> set[str]:
    """Words of which a text must hold one to reach the threshold with any template.

    The cosine is at most the length of the part of the template that the text
    shares, so for each template the heaviest words are taken until the rest is shorter.
    """
    words, weights, _ = word_weights(templates)
    needed = set()
    for own in words:
        parts = sorted(((n * weights[w]) ** 2, w) for w, n in own.items())
        rest = total = sum(part for part, _ in parts)
        while parts and rest >= (threshold - 1e-6) ** 2 * total:
            part, word = parts.pop()
            rest -= part
            needed.add(word)
    return needed


def directory(path: Column) -> Column:
    """The directory of a file; the top one is empty."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def own_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                 threshold: float = THRESHOLD) -> DataFrame:
    """``(path, licence, score)`` of every path with a statement of its own.

    A full licence text in a licence file counts first, then the best statement; of
    equal scores the first name in the alphabet.
    """
    spark = files.sparkSession
    known, parts, unknown = [], [], {}
    for full, texts in ((False, templates), (True, full_texts())):
        words, weights, unknown[full] = word_weights(texts)
        known += [(full, w, weight) for w, weight in weights.items()]
        for i, ((name, _), own) in enumerate(zip(texts, words)):
            norm = math.sqrt(sum((n * weights[w]) ** 2 for w, n in own.items()))
            parts += [(full, i, name, w, n * weights[w] / norm) for w, n in own.items() if weights[w]]
    # Both tables are as small as the lists of licences.
    known = spark.createDataFrame(known, "full boolean, word string, weight double")
    parts = spark.createDataFrame(parts, "full boolean, template int, licence string, word string, part double")
    needed = F.array(*map(F.lit, sorted(needed_words(templates, threshold))))

    def words_of(text: Column | str) -> Column:
        return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))

    def telling(text: Column | str) -> Column:
        return F.arrays_overlap(words_of(text), needed)

    licence_file = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)
    texts = (files.where("path IS NOT NULL AND text IS NOT NULL")
             .select("path", F.lower("text").alias("text"), licence_file.alias("whole"))
             .where(F.col("whole") | telling("text"))
             .withColumn("row", F.monotonically_increasing_id()))
    paragraphs = F.split(F.regexp_replace("text", _OWNER, "\n$1\n"), _GAP)
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, _SENTENCE_END)))
    statements = F.array_distinct(F.concat(F.split("text", "\n"), paragraphs, sentences))
    whole = F.when(F.col("whole"), F.array(F.regexp_replace("text", _OWNER, "")))
    units = (texts.select("path", "row", F.lit(False).alias("full"), F.posexplode(statements).alias("unit", "line"))
             .where(telling("line"))
             .unionByName(texts.select("path", "row", F.lit(True).alias("full"), F.posexplode(whole).alias("unit", "line"))))
    unit = ["path", "row", "full", "unit"]
    counted = (units.select(*unit, F.explode(words_of("line")).alias("word"))
               .groupBy(*unit, "word").agg(F.count(F.lit(1)).alias("n"))
               .join(F.broadcast(known), ["full", "word"], "left")
               .withColumn("part", F.col("n") * F.coalesce("weight", F.when(F.col("full"), unknown[True]).otherwise(unknown[False]))))
    sizes = counted.groupBy(*unit).agg(F.sqrt(F.sum(F.col("part") * F.col("part"))).alias("size"))
    products = (counted.withColumnRenamed("part", "own").join(F.broadcast(parts), ["full", "word"])
                .groupBy(*unit, "template", "licence").agg(F.sum(F.col("own") * F.col("part")).alias("product")))
    scored = products.join(sizes, unit).withColumn("score", F.col("product") / F.col("size")).where(F.col("score") >= threshold)
    best = F.min(F.struct((~F.col("full")).alias("statement"), (-F.round("score", 9)).alias("low"), "licence"))
    return scored.groupBy("path").agg(best.alias("best")).select("path", "best.licence", (-F.col("best.low")).alias("score"))


def nearest_above(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """``(directory, licence, licence_directory)``: what each directory takes from
    the nearest of itself and those above it that is in ``licensed``."""
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, F.lit(1), n)))
    steps = directories.select("directory", F.explode(F.array_distinct(above)).alias("licence_directory"))
    return (steps.join(licensed, "licence_directory").groupBy("directory")
            .agg(F.max_by(F.struct("licence", "licence_directory"), F.length("licence_directory")).alias("near"))
            .select("directory", "near.licence", "near.licence_directory"))


def file_licences(files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licence of every row of ``files``, which has ``path`` and ``text``.

    Adds ``licence``, ``score`` (of an own statement) and ``licence_directory`` (where
    an inherited one comes from) to the other columns, in place of ``text`` and of
    columns of these names.  Rows with the same path are versions of one file
    and share its licence.  A null or empty text has no statement but inherits;
    a null path has no licence.
    """
    named = files.drop("licence", "score", "licence_directory", "directory")
    # Used twice below, and dear to find.
    scratch = new_scratch_dir(files.sparkSession, "licences")
    own_licences(named.select("path", "text"), templates, threshold).write.parquet(scratch)
    own = files.sparkSession.read.parquet(scratch)
    name = F.element_at(F.split("path", "/"), -1)
    licensed = (own.where(name.rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("licence_directory"))
                .agg(F.min(F.struct((-F.col("score")).alias("low"), "licence")).alias("best"))
                .select("licence_directory", "best.licence"))
    placed = named.drop("text").withColumn("directory", directory(F.col("path")))
    near = nearest_above(placed.select("directory").where("directory IS NOT NULL").distinct(), licensed)
    return (placed.join(own.withColumnRenamed("licence", "own"), "path", "left").join(near, "directory", "left")
            .withColumn("licence_directory", F.when(F.col("own").isNull(), F.col("licence_directory")))
            .withColumn("licence", F.coalesce("own", "licence")).drop("own", "directory"))
