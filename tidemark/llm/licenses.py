"""License notices in texts: MinHash bands find templates, shingle containment confirms them.

Texts are looked at in overlapping windows of twice a template's length, so
that every notice lies whole within one. A window meets a template in a band
when both have the same least hash there. That needs the template's own least
shingle in the window, so texts without any such shingle are dropped before windows
are made. All of it is built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import tables
from tidemark.operators.rows import keep_rows

#: Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Other notices, titles and clauses of licenses. Those of related licenses are short enough that the words in which
#: they differ stand in more than a fifth of their shingles.
FURTHER = {
    "0BSD": ("purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES",),
    "AGPL-3.0": ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
                 "licensed under the GNU Affero General Public License, version 3",
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004",),
    "BSD-3-Clause": ("may be used to endorse or promote products derived from this software without specific prior written permission",),
    "BSD-4-Clause": ("All advertising materials mentioning features or use of this software must display the following acknowledgement",),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "CC-BY-NC-4.0": ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",),
    "CC-BY-NC-SA-4.0": ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",),
    "CC-BY-ND-4.0": ("licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",),
    "CC-BY-SA-4.0": ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",),
    "CC0-1.0": ("has waived all copyright and related or neighboring rights to",
                "the Creative Commons CC0 1.0 Universal"),
    "EPL-2.0": ("terms of the Eclipse Public License 2.0",
                "terms of the Eclipse Public License v. 2.0"),
    "GPL-2.0": ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
                "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
                "under the GNU General Public License, version 2",
                "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June"),
    "LGPL-2.1": ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0": ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    "MIT": ("Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "MPL-2.0": ("Mozilla Public License Version 2.0 1. Definitions",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": ("This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages",),
}
#: Notices that other licenses share or nearly share, and within how many words of their start the others' own words follow.
REFINED = (("BSD-2-Clause", ("BSD-3-Clause", "BSD-4-Clause"), 130), ("ISC", ("0BSD",), 30), ("GPL-3.0", ("GPL-2.0",), 6))
SIZE = 5
CONTAINED = 0.8
#: Least probability that a window meets the template that it contains.
FOUND = 0.9999


def usual_notices(spark: SparkSession) -> DataFrame:
    """NOTICES and FURTHER as rows (license, text)."""
    rows = [*NOTICES.items(), *((name, text) for name, texts in FURTHER.items() for text in texts)]
    return spark.createDataFrame(rows, "license string, text string")


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingled(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their ``text`` replaced by ``name``, the hashes of all runs of SIZE words, in order.

    The words are a column first, as a lambda would split the text again for each element.
    """
    places = F.when(F.size("words") >= SIZE, F.sequence(F.lit(0), F.size("words") - SIZE)).otherwise(F.array().cast("array<int>"))
    return (rows.withColumn("words", words_of(F.col("text")))
            .withColumn(name, F.transform(places, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SIZE)))))
            .drop("text", "words"))


def bands(longest: int) -> int:
    """Bands of one row that windows for templates of longest/2 to ``longest`` shingles need."""
    least = CONTAINED * (longest // 2 + 1)
    similarity = least / (2 * longest + (longest // 2 + 1) - least)
    return math.ceil(math.log(1 - FOUND) / math.log(1 - similarity))


def signature(found: Column, n: Column) -> Column:
    """The least hash of the shingles in each of ``n`` bands."""
    return F.transform(F.sequence(F.lit(1), n), lambda band: F.array_min(F.transform(found, lambda x: F.xxhash64(x, band))))


def scan(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, license, first_word, containment) for each notice in ``docs`` (doc_id, text).

    ``templates`` (license, text) is a list of notices, small enough for a plan's
    constants; those of fewer than five words are left out. A notice counts
    when a window holds 0.8 of its distinct five-word shingles or more;
    ``first_word`` is the place of the first one. Copies that overlapping windows see twice
    count once. Null, empty and short texts have none.
    """
    known = (shingled(templates.where("license is not null").select("license", "text"), "template")
             .withColumn("template", F.array_distinct("template"))
             .withColumn("longest", F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.size("template"), F.lit(1))))).cast("int")))
    known = tables.written(known, "license-templates").where(F.size("template") > 0)
    sizes = sorted(r.longest for r in known.select("longest").distinct().collect())
    found = None
    texts = shingled(docs.select("doc_id", "text"), "found")
    signed = []
    for longest in sizes:
        n = bands(longest)
        own = known.where(F.col("longest") == longest).withColumn("signature", signature(F.col("template"), F.lit(n)))
        least = own.select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("band"), "template").select(
            F.explode(F.filter("template", lambda x: F.xxhash64(x, F.col("band")) == F.array_min(
                F.transform("template", lambda y: F.xxhash64(y, F.col("band"))))))).distinct()
        signed.append((longest, own, [r[0] for r in least.collect()]))
    if not signed:
        return docs.select("doc_id", *(F.lit(None).cast(t).alias(c) for c, t in (("license", "string"), ("first_word", "int"), ("containment", "double")))).limit(0)
    keys = sorted({key for _, _, own in signed for key in own})
    some = tables.written(keep_rows(texts, F.arrays_overlap("found", F.array(*map(F.lit, keys))), texts.columns), "license-texts")
    for longest, own, _ in signed:
        start = F.explode(F.sequence(F.lit(0), F.size("found") - 1, F.lit(longest)))
        windows = (some.select("doc_id", "found", start.alias("start"))
                   .select("doc_id", "start", F.slice("found", F.col("start") + 1, 2 * longest).alias("window")))
        met = (windows.select("doc_id", "start", "window", F.posexplode(signature(F.col("window"), F.lit(bands(longest)))).alias("band", "value"))
               .join(own.select("license", "template", F.posexplode("signature").alias("band", "value")), ["band", "value"])
               .dropDuplicates(["doc_id", "start", "window", "license", "template"]))
        share = F.size(F.array_intersect("template", "window")) / F.size("template")
        place = F.array_min(F.filter(F.transform("template", lambda x: F.array_position("window", x)), lambda i: i > 0))
        part = (met.select("doc_id", "license", (F.col("start") + place - 1).cast("int").alias("first_word"), share.alias("containment"))
                .where(F.col("containment") >= CONTAINED))
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "license", "first_word").agg(F.max("containment").alias("containment"))


def told_apart(found: DataFrame) -> DataFrame:
    """``found`` with a notice that several licenses share named by the clause that follows, if any."""
    for shared, own, reach in REFINED:
        near = Window.partitionBy("doc_id").orderBy("first_word")
        clause = F.max(F.when(F.col("license").isin(*own), F.col("license"))).over(near.rangeBetween(0, reach))
        start = F.max(F.col("license") == shared).over(near.rangeBetween(-reach, 0))
        found = (found.select("*", clause.alias("clause"), start.alias("started"))
                 .where(~(F.col("license").isin(*own) & F.col("started")))
                 .withColumn("license", F.when(F.col("license") == shared, F.coalesce("clause", "license")).otherwise(F.col("license")))
                 .drop("clause", "started"))
    return found


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The usual license notices in all documents."""
    return told_apart(scan(tables.read(spark, source_dir, "documents"), usual_notices(spark)))
