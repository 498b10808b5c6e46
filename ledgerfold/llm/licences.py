"""Find the licence of every file of a source tree.

Whole files are compared with full licence texts, and sentences and paragraphs
that speak of a licence with known notices, by the cosine of their sparse TF-IDF
vectors. An SPDX line names its licence itself.
A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file. All of it is DataFrame functions.
"""

from __future__ import annotations

from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and usual headings by SPDX identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Licensed under the BSD 2-Clause License"),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD style license, redistribution and use in source and binary forms are permitted",
        "BSD 3-Clause License", "Licensed under the BSD 3-Clause License",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0, the Creative Commons Attribution NonCommercial 4.0 International License",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    ),
    "MIT": (
        "Released under the MIT License, permission is hereby granted free of charge", "MIT License", "The MIT License (MIT)", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v 2.0", "Mozilla Public License Version 2.0"),
    "Proprietary": ("Copyright, all rights reserved, no part may be reproduced without permission",),
}
#: Full texts, one file for each SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
CUE = r"licen[sc]e|copyright|all rights reserved|spdx|public domain|permission is hereby granted"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"
NOT_WORD = r"[^a-z0-9]+"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda t: t != "")


def notice_weights(notices: list[tuple[str, str]]) -> tuple[list[dict[str, float]], dict[str, float], float]:
    """Unit TF-IDF vectors of the notices, the IDF of their terms, and that of any other term."""
    cut = ["".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split() for _, text in notices]
    held = [set(words) for words in cut]
    idf = {t: log((1 + len(cut)) / (1 + sum(t in words for words in held))) + 1 for t in set().union(*held)}
    vectors = []
    for words in cut:
        raw = {t: words.count(t) * idf[t] for t in set(words)}
        size = sqrt(sum(v * v for v in raw.values()))
        vectors.append({t: v / size for t, v in raw.items()})
    return vectors, idf, log(1 + len(cut)) + 1


def close_notices(parts: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """``path``, ``file``, ``licence``, ``similarity`` where the ``text`` of a part reaches the cosine ``least`` with a notice."""
    vectors, idf, other = notice_weights(notices)
    spark = parts.sparkSession
    weights = spark.createDataFrame(
        [(t, i, notices[i][0], w) for i, v in enumerate(vectors) for t, w in v.items()], "term string, notice int, licence string, weight double")
    rarity = spark.createDataFrame(list(idf.items()), "term string, idf double")
    counted = parts.select("path", "file", F.xxhash64("text").alias("part"), F.explode(terms(F.col("text"))).alias("term")).groupBy(
        "path", "file", "part", "term").agg(F.count("*").alias("n"))
    weighed = counted.join(F.broadcast(rarity), "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(other)))
    lengths = weighed.groupBy("file", "part").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    dots = weighed.join(F.broadcast(weights), "term").groupBy("path", "file", "part", "notice", "licence").agg(F.sum(F.col("w") * F.col("weight")).alias("dot"))
    cosine = F.round(F.col("dot") / F.col("size"), 9)
    return dots.join(lengths, ["file", "part"]).select("path", "file", "licence", cosine.alias("similarity")).where(F.col("similarity") >= least)


def scan_licences(
    files: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, least: float = 0.45, least_whole: float = 0.85,
    path_col: str = "path", text_col: str = "text",
) -> DataFrame:
    """``path``, ``licence``, ``similarity``, ``origin`` for every row of ``files``.

    ``origin`` is "own" for a file with an SPDX line, one that reaches
    the cosine ``least_whole`` with a full licence text, or one whose best sentence
    or paragraph reaches ``least`` with a notice, in this order; "inherited" for one that takes a directory's licence, whose path is
    then in ``inherited_from``, and "none" otherwise, also for null or empty
    texts without a licence above them. Equal cosines go to the first identifier
    in alphabetical order. Rows without a path can't inherit.
    """
    short = [(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    full = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))

    # Few texts speak of a licence; only these are taken apart.
    speaking = rows.where(F.lower("text").rlike(CUE)).select("path", F.xxhash64("path", "text").alias("file"), "text").dropDuplicates(["file"])
    plain = F.regexp_replace("text", r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|;+|--+)?[ \t\r]*", "")
    pieces = F.concat(F.split("text", r"\n|(?<=[.!?;])\s+(?=\p{Lu})"), F.split(plain, r"\n\n+"))
    parts = speaking.select("path", "file", F.explode(F.array_distinct(F.filter(pieces, lambda s: F.lower(s).rlike(CUE)))).alias("text"))
    named = speaking.select("path", "file", F.regexp_extract("text", SPDX, 1).alias("licence"), F.lit(1.0).alias("similarity")).where("licence != ''")
    close = named.withColumn("kind", F.lit(0)).unionByName(close_notices(speaking, full, least_whole).withColumn("kind", F.lit(1))).unionByName(
        close_notices(parts, short, least).withColumn("kind", F.lit(2)))
    best = close.groupBy("path", "file").agg(F.min(F.struct("kind", (-F.col("similarity")).alias("far"), "licence")).alias("best")).select(
        "path", "file", F.col("best.licence").alias("licence"), (-F.col("best.far")).alias("similarity"))

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    given = best.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.min(F.struct(-F.col("similarity"), "licence", "path")).alias("given"))
    # Each directory looks up its ancestors once, however many files it holds.
    folders = rows.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    nearest = folders.select("folder", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("above")).join(given, "above").groupBy("folder").agg(
        F.max_by("given", F.length("above")).alias("given"))
    own = best.select(F.col("file").alias("own_file"), F.col("licence").alias("own_licence"), "similarity").dropDuplicates(["own_file"])
    all_rows = rows.select("path", F.xxhash64("path", "text").alias("file"), folder.alias("folder"))
    joined = all_rows.join(own, F.col("file") == F.col("own_file"), "left").join(nearest, "folder", "left")
    return joined.select(
        "path", F.coalesce("own_licence", "given.licence").alias("licence"), "similarity",
        F.when(F.col("own_licence").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(F.col("own_licence").isNull(), F.col("given.path")).alias("inherited_from"),
    )
