"""Which licence each file of a source tree is under.

Runs of adjacent lines, about as long as a notice, are compared with the notices of well-known
licences by the cosine of their TF-IDF weights, so it doesn't matter how a notice is wrapped.
A file without a notice of its own is under the licence file in its nearest directory upwards.
All steps are DataFrame operations.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.saved import saved

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version."
)
_GNU_OPENING = (
    "GNU {name} Version {version}, {date} Copyright (C) {years} Free Software Foundation, Inc. "
    "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
)


def _gnu(name: str, version: str, date: str, years: str, work: str = "program") -> tuple[str, ...]:
    """One line, the header of source files and the opening of the licence's text."""
    known = {"name": name, "version": version, "date": date, "years": years, "work": work}
    return (f"This work is licensed under the GNU {name}, version {version}.", _GNU_HEADER.format(**known), _GNU_OPENING.format(**known))


_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction"
)
_MIT_RIGHTS = (
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
    "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER "
    "RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH "
    "THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_TWO = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution."
)
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
_BSD_AS_IS = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE "
    "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Notices by SPDX identifier: single lines, headers of source files, and licence texts, of the long ones the opening.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007", "2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", f"{_BSD_GRANT} {_BSD_TWO} {_BSD_AS_IS}"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", _BSD_GRANT, f"{_BSD_GRANT} {_BSD_TWO} {_BSD_THIRD} {_BSD_AS_IS}"),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International Public License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991", "1989, 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007", "2007"),
    "ISC": (_ISC_GRANT, f"{_ISC_GRANT} {_ISC_AS_IS}"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "1991, 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "2007", "library"),
    "MIT": ("Released under the MIT License.", f"{_MIT_GRANT}.", f"{_MIT_GRANT}, {_MIT_RIGHTS} {_MIT_CONDITION} {_AS_IS}"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
        "contributes to the creation of, or owns Covered Software.",
    ),
}
#: Least cosine of a run of lines with a notice.
LEAST_COSINE = 0.7
#: Lengths of the runs compared, in hundredths of the notice's words; 0 is a single line.
RUN_LENGTHS = (0, 50, 75, 100, 130)
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([-._].*)?$"
_SEPARATORS = "[^a-z0-9]+"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _SEPARATORS), "")


def _notice_terms() -> list[tuple[str, int, str, int]]:
    """Licence, notice number, term and its count there."""
    rows, number = [], 0
    for licence, notices in NOTICES.items():
        for notice in notices:
            words = re.findall("[a-z0-9]+", notice.lower())
            rows += [(licence, number, term, words.count(term)) for term in sorted(set(words))]
            number += 1
    return rows


def _telling_terms(notices: dict[int, dict[str, float]], idf: dict[str, float]) -> set[str]:
    """Terms of which a run of lines needs at least one to reach LEAST_COSINE with any notice.

    The cosine is at most the length of the notice's vector over the shared terms as a part of
    its whole length, so the terms that most files hold are left out as long as they can't reach it alone.
    """
    telling = set()
    for weights in notices.values():
        whole, common = sum(w * w for w in weights.values()), 0.0
        for term, weight in sorted(weights.items(), key=lambda t: (idf[t[0]], t[0])):
            common += weight * weight
            if common >= LEAST_COSINE**2 * whole * 0.999:
                telling.add(term)
    return telling


def _lines_near(files: DataFrame, pattern: str, reach: int) -> DataFrame:
    """The lines with words that are at most `reach` words from a line with the pattern, and how many words come before each."""
    held = files.where(F.col("text").rlike(pattern)).withColumn("hash", F.xxhash64("text")).dropDuplicates(["path", "hash"])
    lines = (
        held.select("path", F.col("hash").alias("text"), F.posexplode(F.split("text", "\n")).alias("n", "line"))
        .select("path", "text", "n", _terms(F.col("line")).alias("terms"), F.col("line").rlike(pattern).alias("telling"))
        .where(F.size("terms") > 0)
    )
    file = Window.partitionBy("path", "text")
    before = F.sum(F.size("terms")).over(file.orderBy("n")) - F.size("terms")
    lines = lines.withColumn("start", before)
    # a line before the telling one reaches it by its start, a line after it only by the telling line's end
    end = F.col("start") + F.size("terms")
    last = F.max(F.when(F.col("telling"), end)).over(file.orderBy("n"))
    following = F.min(F.when(F.col("telling"), F.col("start"))).over(file.orderBy("n").rowsBetween(0, Window.unboundedFollowing))
    near = (F.col("start") - last <= reach) | (following - F.col("start") <= reach)
    return lines.withColumn("near", near).where("near").select("path", "text", "n", "start", "terms")


def own_licences(files: DataFrame) -> DataFrame:
    """For each path with a notice in its text, the licence with the best cosine (of equals the last by name)."""
    rows = _notice_terms()
    vocabulary = sorted({row[2] for row in rows})
    n_files = files.count()
    held = files.select(F.explode(F.array_intersect(_terms(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("term"))
    found = dict(held.groupBy("term").count().collect())  # the notices' terms at most
    rarest = math.log(n_files + 1) + 1
    idf = {term: math.log((n_files + 1) / (found.get(term, 0) + 1)) + 1 for term in vocabulary}
    notices: dict[int, dict[str, float]] = {}
    for _, number, term, count in rows:
        notices.setdefault(number, {})[term] = count * idf[term]
    length = {number: math.sqrt(sum(w * w for w in weights.values())) for number, weights in notices.items()}
    weighted = [(licence, number, term, notices[number][term] / length[number]) for licence, number, term, _ in rows]
    spark = files.sparkSession
    known = spark.createDataFrame([(t, w) for t, w in idf.items()], "term string, idf double")
    templates = spark.createDataFrame(weighted, "licence string, notice int, term string, part double")
    words: dict[int, int] = {}
    for _, number, _, count in rows:
        words[number] = words.get(number, 0) + count
    sizes = spark.createDataFrame(list(words.items()), "notice int, words int")

    telling = "|".join(sorted(_telling_terms(notices, idf) & found.keys())) or "(?!)"
    pattern = rf"(?i)(?<![a-z0-9])({telling})(?![a-z0-9])"
    lines = saved(_lines_near(files, pattern, max(words.values()) * max(RUN_LENGTHS) // 100), "licence-lines")
    line = ["path", "text", "n"]
    terms = (
        lines.select(*line, F.explode("terms").alias("term"))
        .groupBy(*line, "term")
        .count()
        .join(F.broadcast(known), "term", "left")
        .select(*line, "term", (F.col("count") * F.coalesce("idf", F.lit(rarest))).alias("weight"))
    )
    terms = saved(terms, "licence-terms")
    squares = terms.groupBy(*line).agg(F.sum(F.col("weight") ** 2).alias("square"))
    shared = terms.join(F.broadcast(templates), "term").groupBy(*line, "notice").agg(F.sum(F.col("weight") * F.col("part")).alias("product"))
    compared = (
        lines.select(*line, "start")
        .join(squares, line)
        .crossJoin(F.broadcast(sizes))
        .join(shared, [*line, "notice"], "left")
        .withColumn("at", (F.col("start") * 100_000 / F.col("words")).cast("long"))
    )
    # a run's product with a notice is the sum of its lines'; its square is their sum at least, as lines can share terms
    runs = []
    for length in RUN_LENGTHS:
        run = Window.partitionBy("path", "text", "notice").orderBy("at").rangeBetween(0, max(0, length * 1000 - 100))
        runs.append(F.struct(F.sum("product").over(run).alias("product"), F.sum("square").over(run).alias("square"), F.max("n").over(run).alias("last")))
    run = ["path", "text", "notice", "n", "last"]
    likely = (
        compared.select("path", "text", "notice", "n", F.array_distinct(F.array(*runs)).alias("runs"))
        .select("path", "text", "notice", "n", F.inline("runs"))
        .where(F.col("product") >= LEAST_COSINE * 0.999 * F.sqrt("square"))
        .groupBy(*run)
        .agg(F.max("product").alias("product"))
    )
    within = terms.select("path", "text", F.col("n").alias("line"), "term", "weight")
    cosines = (
        likely.join(within, ["path", "text"])
        .where("line between n and last")
        .groupBy(*run, "product", "term")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*run, "product")
        .agg((F.col("product") / F.sqrt(F.sum(F.col("weight") ** 2))).alias("cosine"))
        .join(F.broadcast(templates.select("notice", "licence").distinct()), "notice")
    )
    best = cosines.where(F.col("cosine") >= LEAST_COSINE).groupBy("path").agg(F.max(F.struct(F.round("cosine", 9).alias("cosine"), "licence")).alias("best"))
    return best.select("path", "best.licence", "best.cosine")


def file_licences(files: DataFrame) -> DataFrame:
    """Per path: its licence, the cosine with that licence's notice, and the file that says so.

    files has path (parts separated by slashes) and text; other columns are ignored. A notice in
    the file itself counts first, then the licence file in the nearest directory upwards; of
    several licence files there the one with the best cosine. Without either, all three are null.
    Null paths and texts count as empty; rows that repeat a path are one file with all their lines.
    """
    files = files.select(F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = saved(own_licences(files), "file-licences")
    parts = F.split("path", "/")
    folder = F.concat_ws("/", F.slice(parts, F.lit(1), F.size(parts) - 1))
    by_folder = (
        own.where(F.element_at(parts, -1).rlike(LICENCE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.max(F.struct("cosine", "licence", F.col("path").alias("stated_in"))).alias("given"))
    )
    paths = files.select("path").distinct()
    upwards = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda depth: F.concat_ws("/", F.slice(parts, F.lit(1), depth)))
    inherited = (
        paths.join(own, "path", "left_anti")
        .select("path", F.posexplode(upwards).alias("depth", "folder"))
        .join(by_folder, "folder")
        .groupBy("path")
        .agg(F.max(F.struct("depth", "given")).alias("nearest"))
        .select("path", "nearest.given.licence", "nearest.given.cosine", "nearest.given.stated_in")
    )
    stated = own.withColumn("stated_in", F.col("path")).unionByName(inherited)
    return paths.join(stated, "path", "left")
