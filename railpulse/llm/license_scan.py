"""Licences of files: TF-IDF cosine to licence notices, then inheritance from directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored

_CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International", "": ""}


def _creative_commons() -> dict[str, list[str]]:
    """Long and short notices of every Creative Commons licence; without a version, the name has none."""
    notices = {}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        title = "-".join(_CC_TERMS[part] for part in code.split("-"))
        for version, edition in _CC_VERSIONS.items():
            long = " ".join(filter(None, ["Creative Commons", title, version, edition, "License"]))
            short = f"CC {code} {version}".rstrip()
            notices[f"CC-{code}-{version}".rstrip("-")] = [f"Licensed under the {long}.", f"Licensed under {short}."]
    return notices


# Notices by SPDX identifier, as they are put in file headers and licence files.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under Apache 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under GPLv3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under GPLv2."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "Licensed under LGPLv3."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under LGPLv2.1."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "Licensed under AGPLv3."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "ISC": ["Licensed under the ISC License."],
    "Zlib": ["Licensed under the zlib License."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "EPL-2.0": ["Made available under the terms of the Eclipse Public License 2.0."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal.", "Licensed under CC0 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
} | _creative_commons()
# The titles that open the licences' own files, by SPDX identifier.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
}
# The first lines of a text, up to an empty one: in a licence's own file, its title.
OPENING = r"^\s*(\S.*(?:\R.*\S.*){1,3})"
LEAST_TITLE_COSINE = 0.8
# With more text around it than this, a title is too small a part to reach that cosine.
LONGEST_OPENING = 400
# A line is a notice only if it has one of these words, which every template has.
MARKERS = r"(?i)licen[cs]e|permission|redistribution|public domain|all rights reserved|\bcc0|\bcc[ -]by\b"
# Of these lines, the ones that state terms of use, whether or not a template is close.
STATED = (
    r"(?i)\b(?:licen[cs]ed|released|distributed|available|provided|published)\s+(?:\S+\s+){0,4}?under\b"
    r"|^\W*licen[cs]e\s*:\s*\S|spdx-license-identifier|all rights reserved|permission is (?:hereby )?granted"
    r"|redistribution and use|\b(?:in|to|into) the public domain|\bcc0|\bcc[ -]by\b"
)
LICENCE_FILES = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
LEAST_COSINE = 0.6


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def scan_licences(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The licence of every file, its own or that of the nearest directory above it.

    ``files`` needs a unique ``doc_id``, ``path`` (parts separated by ``/``) and
    ``text``; other columns are ignored. All lines of a whole text are searched for
    notices. A text that opens with the title of a licence is that licence, whatever
    others it mentions further on. Returns one row per file: ``doc_id, path, license, score, origin``. With
    a notice of its own, ``origin`` is ``own``, and ``score`` the cosine to the closest
    template; otherwise ``inherited`` from the licence file in its directory or the
    nearest one above; otherwise all three are null. They are null too for a file that
    states terms no template is close to: it inherits nothing, and as a licence file it
    leaves the files below it without a licence. Equally close licences give the first by
    name. Null texts have no notice; null paths inherit nothing.
    """
    own = stored(_own_licences(spark, files))
    named = files.select("doc_id", "path").join(own.withColumn("stated", F.lit(True)), "doc_id", "left")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    granted = (
        own.join(files.select("doc_id", "path").where(F.col("path").rlike(LICENCE_FILES)), "doc_id")
        .groupBy(directory.alias("above"))
        .agg(F.min(F.struct(F.coalesce(-F.col("score"), F.lit(1.0)), "license")).alias("grant"))
        .select("above", F.col("grant.license").alias("granted"))
    )
    # Each directory is resolved once, from all the directories above it.
    parts = F.split("directory", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        files.select(directory.alias("directory")).where("directory IS NOT NULL").distinct()
        .select("directory", F.explode(F.array_distinct(levels)).alias("above"))
        .join(granted, "above")
        .groupBy("directory")
        .agg(F.max_by("granted", F.length("above")).alias("granted"))
    )
    granted_here = F.when(F.col("stated").isNull(), F.col("granted"))
    found = F.when(F.col("license").isNotNull(), "own").when(granted_here.isNotNull(), "inherited")
    return (
        named.withColumn("directory", directory)
        .join(inherited, "directory", "left")
        .select("doc_id", "path", F.coalesce("license", granted_here).alias("license"), "score", found.alias("origin"))
    )


def _own_licences(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``doc_id, license, score`` of files that state terms; null where no template is close enough."""
    opening = F.struct(F.lit(True).alias("opens"), F.regexp_extract("text", OPENING, 1).alias("line"))
    body = F.transform(F.array_distinct(F.split("text", r"\R")), lambda line: F.struct(F.lit(False).alias("opens"), line.alias("line")))
    lines = stored(
        files.where(F.col("text").rlike(MARKERS))
        .select("doc_id", F.explode(F.concat(F.array(opening), body)).alias("found"))
        .select("doc_id", "found.*")
        .where(F.when(F.col("opens"), F.length("line") <= LONGEST_OPENING).otherwise(True) & F.col("line").rlike(MARKERS))
    )
    distinct = lines.groupBy("line").agg(F.count("*").alias("n"))
    rows = [(name, number, text) for name, texts in NOTICES.items() for number, text in enumerate(texts)]
    rows += [(name, -1, text) for name, text in TITLES.items()]
    templates = spark.createDataFrame(rows, "license string, number int, notice string")
    terms = distinct.select("line", "n", F.explode(_terms(F.col("line"))).alias("term"))
    template_terms = templates.select("license", "number", F.explode(_terms(F.col("notice"))).alias("term"))
    # How many notices, in the files and among the templates, use a term.
    uses = (
        terms.distinct().select("term", "n")
        .unionByName(template_terms.distinct().select("term", F.lit(1).cast("long").alias("n")))
        .groupBy("term").agg(F.sum("n").alias("uses"))
    )
    total = distinct.agg((F.coalesce(F.sum("n"), F.lit(0)) + len(rows)).alias("total"))
    weights = uses.crossJoin(total).select("term", (1 + F.log(F.col("total") / F.col("uses"))).alias("idf"))

    def weighted(table: DataFrame, *keys: str) -> DataFrame:
        vector = table.groupBy(*keys, "term").agg(F.count("*").alias("tf")).join(weights, "term")
        return vector.withColumn("w", F.col("tf") * F.col("idf"))

    line_vectors = weighted(terms, "line")
    template_vectors = weighted(template_terms, "license", "number")
    line_norms = line_vectors.groupBy("line").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("line_norm"))
    template_norms = template_vectors.groupBy("license", "number").agg(
        F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("template_norm")
    )
    closest = (
        line_vectors.select("line", "term", F.col("w").alias("line_w"))
        .join(template_vectors.select("license", "number", "term", "w"), "term")
        .groupBy("line", "license", "number")
        .agg(F.sum(F.col("line_w") * F.col("w")).alias("product"))
        .join(line_norms, "line")
        .join(template_norms, ["license", "number"])
        .withColumn("score", F.round(F.col("product") / F.col("line_norm") / F.col("template_norm"), 6))
        .where(F.col("score") >= LEAST_COSINE)
        .groupBy("line")
        .agg(F.min(F.struct((-F.col("score")).alias("away"), "license", "number")).alias("best"))
    )
    # An opening counts as a title or not at all: its lines are also looked at one by one.
    titled = (F.col("best.number") == -1) & (F.col("best.away") <= -LEAST_TITLE_COSINE)
    ranked = F.struct(~F.col("opens"), "best.away", "best.license")
    return (
        lines.join(closest, "line", "left")
        .where(F.when(F.col("opens"), titled).otherwise(F.col("best").isNotNull() | F.col("line").rlike(STATED)))
        .groupBy("doc_id").agg(F.min(F.when(F.col("best").isNotNull(), ranked)).alias("best"))
        .select("doc_id", F.col("best.license").alias("license"), (-F.col("best.away")).alias("score"))
    )
