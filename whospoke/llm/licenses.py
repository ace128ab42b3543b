"""License scans: which license each file of a tree stands under.

Notices are the lines that speak of a license or copyright, and the whole text
of license files.  Their sparse TF-IDF vectors are compared with those of short
notices, standard headers and full license texts.  A file without a notice of its own inherits from the nearest
directory above it that has a license file.

Notices repeat a lot, so each different one is compared once.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whospoke.session import checkpoint

# License identifiers and short notices that name them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
]
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
NOTICE = r"(?i)licen[cs]e|copyright|permission is hereby granted|redistribution and use"
MIN_COSINE = 0.6
TEXTS = Path(__file__).parent / "license_texts"   # full texts, and headers for source files


def license_templates() -> list[tuple[str, str]]:
    """License identifiers with short notices, full texts and headers.

    License files are compared whole, other files by their notice lines alone, so
    each text is there in both forms.  The Affero license repeats the GPL's text
    under its own name.
    """
    texts = [(path.name.removesuffix(".txt").removesuffix(".header"), path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    texts += [("AGPL-3.0", re.sub("(?i)(GNU) (General)", r"\1 Affero \2", text)) for name, text in texts if name == "GPL-3.0"]
    lines = [(name, "\n".join(line for line in text.split("\n") if re.search(NOTICE, line))) for name, text in texts]
    return sorted({*NOTICES, *texts, *lines})


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"))


def match_notices(notices: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(digest, license, cosine) for each different notice that comes near a template.

    Reads digest, notice and n, the number of files with it, and license and
    notice of the templates.  Terms are weighed by how few files and templates
    have them.  Of equally near templates the last by name counts.
    """
    texts = notices.select("digest", "notice", "n", F.lit(None).cast("string").alias("license")).union(
        templates.select(F.md5("notice"), "notice", F.lit(1), "license"))
    terms = (texts.select("digest", "license", "n", F.explode(_terms(F.col("notice"))).alias("term"))
             .groupBy("digest", "license", "n", "term").agg(F.count(F.lit(1)).alias("times")))
    seen = terms.groupBy("term").agg(F.sum("n").alias("files"))
    total = texts.agg(F.sum("n").alias("total"))
    weight = F.col("times") * (F.log((F.col("total") + 1) / (F.col("files") + 1)) + 1)
    weights = terms.join(seen, "term").crossJoin(F.broadcast(total)).withColumn("weight", weight)
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    files, known = weights.where("license is null"), weights.where("license is not null")
    norms, known_norms = files.groupBy("digest").agg(norm.alias("norm")), known.groupBy("digest", "license").agg(norm.alias("known_norm"))
    unit = known.join(known_norms, ["digest", "license"]).select(
        F.col("digest").alias("template"), "license", "term", (F.col("weight") / F.col("known_norm")).alias("part"))
    dots = (files.select("digest", "term", "weight").join(unit, "term")
            .groupBy("digest", "template", "license").agg(F.sum(F.col("weight") * F.col("part")).alias("dot")))
    best = dots.join(norms, "digest").groupBy("digest").agg(
        F.max(F.struct(F.round(F.col("dot") / F.col("norm"), 9).alias("cosine"), "license")).alias("best"))
    return best.where(F.col("best.cosine") >= min_cosine).select("digest", "best.license", "best.cosine")


def scan_licenses(files: DataFrame, keep: tuple[str, ...] = (), min_cosine: float = MIN_COSINE) -> DataFrame:
    """The ``keep`` columns with path, license, cosine and the directory it is inherited from.

    Reads path and text.  A notice of its own goes before inheritance; a notice
    near no template counts as none.  Of several license files in a directory
    the one nearest to its template counts, then the last license by name.  A
    null text has no notice; a null path inherits nothing.  Files without a
    license have nulls.
    """
    name, folder = F.substring_index("path", "/", -1), F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    lines = F.array_join(F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE)), "\n")
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    notice = F.when(is_license, F.col("text")).when(F.col("text").rlike(NOTICE), lines)
    read = checkpoint(files.select(F.struct(*keep, "path").alias("row"), folder.alias("folder"), is_license.alias("is_license"), F.nullif(notice, F.lit("")).alias("notice"))
                      .withColumn("digest", F.md5("notice")))
    notices = read.where("digest is not null").groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.first("notice").alias("notice"))
    templates = files.sparkSession.createDataFrame(license_templates(), "license string, notice string")
    matches = match_notices(notices, templates, min_cosine)
    held = read.drop("notice")
    # most files have no notice: they stay out of the join, where all would meet in one task
    own = checkpoint(held.where("digest is not null").join(matches, "digest", "left").unionByName(held.where("digest is null"), allowMissingColumns=True))

    licensed = own.where("is_license and license is not null").groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("cosine", "license")).alias("found"))
    folders = own.where("license is null and row.path is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (folders.select("folder", F.explode(above).alias("above")).join(licensed, "above")
               .groupBy("folder").agg(F.max_by(F.struct("above", "found"), F.length("above")).alias("nearest")))
    out = own.join(nearest, "folder", "left")
    inherited = F.col("license").isNull() & F.col("row.path").isNotNull()
    return out.select(
        "row.*", F.when(inherited, F.col("nearest.found.license")).otherwise(F.col("license")).alias("license"),
        F.when(inherited, F.col("nearest.found.cosine")).otherwise(F.col("cosine")).alias("cosine"),
        F.when(inherited, F.col("nearest.above")).alias("inherited_from"))
