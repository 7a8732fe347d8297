"""Find the licence of each file from notices and licence files around it."""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.session import cut_lineage

# Common short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
       "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
CREATIVE_COMMONS = "Creative Commons {} 4.0 International Public License"
APACHE = ('under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
          "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
# Usual passages of several lines, and titles of licences, as (SPDX identifier, text).
HEADERS = [
    ("AGPL-3.0", GNU.format("Affero General", "3")),
    ("Apache-2.0", f"Licensed {APACHE}"),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE "
                   "file distributed with this work for additional information regarding copyright ownership. "
                   f"The ASF licenses this file to you {APACHE}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", CREATIVE_COMMONS.format("Attribution")),
    ("CC-BY-NC-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial")),
    ("CC-BY-NC-ND-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", CREATIVE_COMMONS.format("Attribution-NoDerivatives")),
    ("CC-BY-SA-4.0", CREATIVE_COMMONS.format("Attribution-ShareAlike")),
    ("GPL-2.0", GNU.format("General", "2")),
    ("GPL-3.0", GNU.format("General", "3")),
    ("LGPL-2.1", GNU.format("Lesser General", "2.1")),
    ("LGPL-3.0", GNU.format("Lesser General", "3")),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MIT", "This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
# What a file has that keeps all rights and names no licence.
RESERVED = "LicenseRef-All-Rights-Reserved"
RESERVED_LINE = r"(?im)^[^\w\n]*+(?:(?:copyright|\(c\)|©)[^\n]*)?\ball rights reserved[^\w\n]*$"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"
NOTICE_FILE = r"(?i)(^|/)notice([.-][^/]*)?$"

# Comments that a file starts with.
LEADING_COMMENT = (r"^\ufeff?(?:\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\(\*[\s\S]*?\*\)|\"{3}[\s\S]*?\"{3}|'{3}[\s\S]*?'{3}"
                   r"|(?:#|//|--|;|%)[^\n]*+))++")
# Who holds the rights differs from file to file.
HOLDER = r"(?im)^[^a-z0-9\n]*(?:copyright[ :]*(?:\(c\)|©|[0-9<\[{])|\(c\)|©)[^\n]*|\ball rights reserved\b"


def whole_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of each licence kept in full."""
    folder = resources("fitrelay.llm") / "licence_texts"
    return sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt"))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def find_notices(files: DataFrame, notices: dict[str, str], min_cosine: float) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of the best notice in each file that has one.

    Each line of a file, and a licence file as a whole, is compared with every
    notice by the cosine of their distinct terms' inverse frequencies.  The
    frequencies of the notices' terms are counted over all lines of all files;
    any other term weighs as much as one seen once.
    """
    known = {name: set(re.findall(TERM, text.lower())) for name, text in notices.items()}
    vocabulary = sorted(set().union(*known.values()))
    listed = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    line = F.explode(F.when(F.col("path").rlike(LICENCE_FILE), F.concat(F.split("text", "\n"), F.array("text")))
                     .otherwise(F.split("text", "\n")))
    units = files.select("path", line.alias("line")).withColumn("terms", _terms(F.col("line")))
    units = units.select("path", F.size("terms").alias("size"), F.array_intersect("terms", listed).alias("terms"))
    seen = {row[0]: row[1] for row in units.select(F.explode(F.concat("terms", F.array(F.lit(""))))).groupBy("col").count().collect()}
    weight = {term: F.log(F.lit((2.0 + seen.get("", 0)) / (1.0 + seen.get(term, 0)))) for term in ["", *vocabulary]}
    numbers = {term: row for term, row in zip(weight, files.sparkSession.range(1).select(*weight.values()).first())}
    other = max(numbers.values())
    squares = F.create_map(*[F.lit(x) for term in vocabulary for x in (term, numbers[term] ** 2)])
    add = lambda terms: F.aggregate(terms, F.lit(0.0), lambda total, term: total + squares[term])
    # The cosine is at most the root of the shared part of the notice's own weight.
    least = min_cosine ** 2 * min(sum(numbers[term] ** 2 for term in terms) for terms in known.values())
    units = units.withColumn("shared", add(F.col("terms"))).where(F.col("shared") >= 0.999 * least).withColumn(
        "norm", F.sqrt(F.col("shared") + (F.col("size") - F.size("terms")) * other ** 2))
    scores = []
    for name, terms in known.items():
        own = F.array_intersect("terms", F.array(*map(F.lit, sorted(terms))))
        norm = sum(numbers[term] ** 2 for term in terms) ** 0.5
        scores.append(F.struct((add(own) / (F.col("norm") * norm)).alias("cosine"), F.lit(name).alias("license")))
    best = units.select("path", F.array_max(F.array(*scores)).alias("best")).where(F.col("best.cosine") >= min_cosine)
    return best.groupBy("path").agg(F.max("best").alias("best")).select("path", "best.license", "best.cosine")


def find_texts(files: DataFrame, templates: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """``path``, ``license``, ``cosine`` and ``whole`` of the best template in each file that holds one.

    A licence file, or the comments that another file starts with, is compared
    with every template as a whole and paragraph by paragraph.  Terms are weighed
    by how few templates hold them, so a file's result depends on no other file;
    a term of no template weighs most.
    """
    known = [set(re.findall(TERM, re.sub(HOLDER, " ", text).lower())) for _, text in templates]
    held = Counter(term for terms in known for term in terms)
    square = lambda term: (1 + math.log((1 + len(known)) / (1 + held[term]))) ** 2
    lines = [f"{term} {square(term)} {','.join(str(at) for at, terms in enumerate(known) if term in terms)}" for term in sorted(held)]
    parts = F.split("row", " ")
    weights = files.sparkSession.range(1).select(F.explode(F.split(F.lit("\n".join(lines)), "\n")).alias("row")).select(
        parts[0].alias("term"), parts[1].cast("double").alias("square"), F.split(parts[2], ",").cast("array<int>").alias("within"))

    block = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(F.regexp_extract("text", LEADING_COMMENT, 0))
    blocks = files.select("path", F.regexp_replace(block, HOLDER, " ").alias("block")).where(F.col("block").rlike("[A-Za-z0-9]"))
    units = blocks.select("path", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("block").alias("part"))),
        F.transform(F.split("block", r"\n[^A-Za-z0-9\n]*(?=\n)"), lambda part: F.struct(F.lit(False).alias("whole"), part.alias("part"))))).alias("unit"))
    units = units.select("path", "unit.whole", F.array_sort(_terms(F.col("unit.part"))).alias("terms")).distinct()
    words = units.select("path", "whole", F.xxhash64("terms").alias("unit"), F.size("terms").alias("size"), F.explode("terms").alias("term"))
    sums = words.join(F.broadcast(weights), "term").groupBy("path", "whole", "unit", "size").agg(
        F.sum("square").alias("shared"), F.count("*").alias("n"),
        *[F.sum(F.when(F.array_contains("within", at), F.col("square")).otherwise(0.0)).alias(f"t{at}") for at in range(len(known))])
    norm = F.sqrt(F.col("shared") + (F.col("size") - F.col("n")) * square(""))
    scores = [F.struct((F.col(f"t{at}") / (norm * sum(map(square, terms)) ** 0.5)).alias("cosine"), F.lit(templates[at][0]).alias("license"))
              for at, terms in enumerate(known)]
    best = sums.select("path", "whole", F.array_max(F.array(*scores)).alias("best")).where(F.col("best.cosine") >= min_cosine)
    return (best.groupBy("path").agg(F.max(F.struct("whole", "best")).alias("top"))
            .select("path", "top.best.license", "top.best.cosine", "top.whole"))


def find_licenses(files: DataFrame, notices: dict[str, str], min_cosine: float) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of each file that states its licence.

    A whole text counts before a passage, that before a single line, and any of
    them before the mere statement that all rights are reserved.
    """
    texts = find_texts(files, [*whole_texts(), *HEADERS, *notices.items()], min_cosine)
    stated = texts.select("path", "license", "cosine", F.when(F.col("whole"), 3).otherwise(2).alias("rank")).unionByName(
        find_notices(files, notices, min_cosine).withColumn("rank", F.lit(1))).unionByName(
        files.where(F.col("text").rlike(RESERVED_LINE)).select(
            "path", F.lit(RESERVED).alias("license"), F.lit(1.0).alias("cosine"), F.lit(0).alias("rank")))
    return (stated.groupBy("path").agg(F.max(F.struct("rank", "cosine", "license")).alias("best"))
            .select("path", "best.license", "best.cosine"))


def scan_licenses(files: DataFrame, notices: dict[str, str] = NOTICES, min_cosine: float = 0.75) -> DataFrame:
    """``path``, ``license``, ``cosine``, ``origin`` and ``found_in`` for every row of ``files(path, text)``.

    A file with a licence text or notice of its own has that licence (``origin``
    is ``own``).  Any other takes that of the licence file in the nearest directory
    above it or beside it (``inherited``), else NULL (``none``).  If no licence is
    recognised in the nearest licence file, it is NULL too (``unknown``): one
    farther up does not hold there.  Of several licence files in one directory the
    closest match counts, then the first by name.  A notice file without a licence
    only gives credits and is passed over.  Files without a path or text have no
    notice; repeated paths share one result.
    """
    found = cut_lineage(find_licenses(files.select("path", "text"), notices, min_cosine), "notices")
    folder = F.regexp_replace(F.coalesce("path", F.lit("")), r"/?[^/]*$", "")
    licensed = (files.select("path").where(F.col("path").rlike(LICENCE_FILE)).join(found, "path", "left")
                .where(F.col("license").isNotNull() | ~F.col("path").rlike(NOTICE_FILE)).withColumn("above", folder).groupBy("above")
                .agg(F.max_by(F.struct("license", "path"), F.struct("cosine", "license", "path")).alias("by")))
    # Each directory once, with every directory above it.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (files.select(folder.alias("folder")).distinct()
                 .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
                 .groupBy("folder").agg(F.max_by("by", F.length("above")).alias("by")))
    return (files.select("path", folder.alias("folder"))
            .join(found, "path", "left").join(inherited, "folder", "left")
            .select("path", F.coalesce("license", "by.license").alias("license"), "cosine",
                    F.when(F.col("license").isNotNull(), "own").when(F.col("by.license").isNotNull(), "inherited")
                    .when(F.col("by").isNotNull(), "unknown").otherwise("none").alias("origin"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("by.path")).alias("found_in")))
