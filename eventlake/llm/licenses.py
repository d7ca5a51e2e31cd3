"""Licences of source files: notices compared with templates, then inherited along the path.

A notice is a paragraph line that speaks of a licence, or a whole licence file. It is a sparse
vector of TF-IDF weights over its words and gets the template with the highest
cosine. A line with an SPDX identifier states its licence. A file without a notice takes the licence of the nearest folder above it that has a
licence file. Texts are never shuffled, only paths and folders are.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.tables import staged

# Usual notices of common licences.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "You may not use this file except in compliance with the License."),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3.",),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
#: Least cosine with the whole text of a licence; different licences reach 0.92, as long legal texts share most words.
WHOLE_SIMILARITY = 0.93
#: A licence stated by its identifier.
SPDX = r"SPDX-License-Identifier:\s*\(?([\w.+-]+)"
#: Lines that can be notices, and names of licence files.
NOTICE = r"(?im)^.*\b(?:licen[cs]ed?|redistribution and use|permission is hereby granted)\b.*$"
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)(?:\.\w+)?$"


def whole_licenses() -> dict[str, str]:
    """The whole texts of licences, by name."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")}


def _vectors(texts: list[tuple[str, str]]) -> tuple[dict[str, list[float]], list[float]]:
    """For each word its weight and its part in the cosine with each text; and the same for a word in no text."""
    counts = [Counter(re.findall(r"[a-z0-9]+", text.lower())) for _, text in texts]
    documents = Counter(word for words in counts for word in words)
    idf = {word: math.log((1 + len(counts)) / (1 + n)) + 1 for word, n in documents.items()}
    lengths = [math.sqrt(sum((n * idf[word]) ** 2 for word, n in words.items())) for words in counts]
    table = {word: [w, *(w * w * words[word] / length for words, length in zip(counts, lengths, strict=True))] for word, w in idf.items()}
    return table, [math.log(1 + len(counts)) + 1, *(0.0 for _ in counts)]


def _sum_of(found: Column, i: int) -> Column:
    return F.aggregate(found, F.lit(0.0), lambda total, w: total + w["parts"][i])


def _best_template(notice: Column, templates: dict[str, tuple[str, ...]]) -> Column:
    """The most similar template of a notice, as (similarity, license); null if only a whole licence is near, but not near enough."""
    texts = [(name, text, 0.0) for name, notices in templates.items() for text in notices]
    texts += [(name, text, WHOLE_SIMILARITY) for name, text in sorted(whole_licenses().items())]
    table, unknown = _vectors([(name, text) for name, text, _ in texts])
    parts_of = F.from_json(F.lit(json.dumps(table)), "map<string,array<double>>")
    words = F.array_sort(F.filter(F.split(F.lower(notice), r"[^a-z0-9]+"), lambda w: w != ""))
    found = F.transform(words, lambda w: F.struct(w.alias("word"), F.coalesce(F.try_element_at(parts_of, w), F.array(*map(F.lit, unknown))).alias("parts")))

    def count(state: Column, w: Column) -> Column:
        # The squares of a word's counts add up from odd numbers, one for each time it occurs.
        n = F.when(state["word"] == w["word"], state["n"] + 1).otherwise(F.lit(1))
        return F.struct(w["word"].alias("word"), n.alias("n"), (state["total"] + (2 * n - 1) * w["parts"][0] * w["parts"][0]).alias("total"))

    def best(found: Column) -> Column:
        start = F.struct(F.lit("").alias("word"), F.lit(0).alias("n"), F.lit(0.0).alias("total"))
        length = F.sqrt(F.aggregate(found, start, count)["total"])
        dots = [_sum_of(found, i + 1) for i in range(len(texts))]
        near = lambda length: F.greatest(*(
            F.when(dot >= least * length, F.struct(F.try_divide(dot, length).alias("similarity"), F.lit(name).alias("license")))
            for dot, (name, _, least) in zip(dots, texts, strict=True)
        ))
        return F.transform(F.array(length), near)[0]

    stated = F.regexp_replace(F.regexp_extract(notice, SPDX, 1), r"(?:-only|-or-later|\+)$", "")
    known = F.when(stated.isin(sorted({name for name, _, _ in texts})), F.struct(F.lit(1.0).alias("similarity"), stated.alias("license")))
    return F.when(stated != "", known).otherwise(F.transform(F.array(found), best)[0])


def license_scan(files: DataFrame, least_similarity: float = 0.5, templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Find the licence of every file in a table with ``path`` and ``text``.

    The best notice of a file counts if its cosine with a template reaches
    ``least_similarity``; the whole text of a licence file is its notice. Otherwise the
    nearest folder above with a licence file decides; two licence files in a folder
    leave the more similar one.

    Returns the other columns of ``files`` (a clashing name gives way), path, license, similarity,
    and ``found_in``: the file itself or the folder; all three are null if nothing applies. A null path has
    no folder, a null text no notice.
    """
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    notices = F.when(is_license, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(NOTICE), F.lit(0)))
    best = F.array_max(F.transform(F.coalesce(notices, F.array().cast("array<string>")), lambda n: _best_template(n, templates or TEMPLATES)))
    folder = F.when(F.instr("path", "/") > 0, F.regexp_extract("path", r"(?s)^(.*)/", 1)).otherwise(F.when(F.col("path").isNotNull(), ""))
    clashing = ("text", "license", "similarity", "found_in", "folder", "best", "is_license")
    own = files.select(*(c for c in files.columns if c not in clashing), folder.alias("folder"), best.alias("best"), is_license.alias("is_license"))
    own = own.withColumn("best", F.when(F.col("best.similarity") >= least_similarity, F.col("best")))
    own = staged(own, "notices")

    licensed = own.where("is_license AND best IS NOT NULL").groupBy("folder").agg(F.max("best").alias("inherited"))
    licensed = staged(licensed.withColumnRenamed("folder", "above"), "licensed-folders")
    parts = F.split("folder", "/")
    folders = own.where("best IS NULL AND folder IS NOT NULL").select("folder").distinct()
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    above = folders.select("folder", F.inline(above)).join(licensed, "above")
    nearest = staged(above.groupBy("folder").agg(F.max_by(F.struct("inherited", "above"), "depth").alias("nearest")), "inherited-licences")

    found = own.join(nearest, "folder", "left")
    kept = [c for c in own.columns if c not in ("folder", "best", "is_license")]
    inherited = F.when(F.col("best").isNull(), F.col("nearest"))
    return found.select(
        *kept,
        F.coalesce("best.license", inherited["inherited"]["license"]).alias("license"),
        F.coalesce("best.similarity", inherited["inherited"]["similarity"]).alias("similarity"),
        F.when(F.col("best").isNotNull(), F.col("path")).otherwise(inherited["above"]).alias("found_in"),
    )
