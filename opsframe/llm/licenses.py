"""Find license notices in documents with DataFrame functions only.

Text windows as long as a notice get MinHash bands over their word shingles; windows
that share a band with a notice are compared exactly by the share of the notice's
shingles they contain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.session import materialize

#: GNU licenses: SPDX name, the word that tells it from the others, and versions as notices write them.
GNU = [("GPL", "General", ("2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")),
       ("AGPL", "Affero General", ("3",))]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Common license notices by SPDX identifier. The conditions that all BSD licenses begin with count as "BSD".
NOTICES = [
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("0BSD", "BSD Zero Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "under the ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
for _spdx, _name, _versions in GNU:
    for _version in _versions:
        NOTICES += [(f"{_spdx}-{_version if '.' in _version else _version + '.0'}", _notice) for _notice in (
            f"This work is licensed under the GNU {_name} Public License, version {_version}.",
            f"GNU {_name} Public License version {_version}", f"GNU {_name} Public License v{_version}", f"GNU {_spdx} version {_version}", f"GNU {_spdx}v{_version}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.")]
for _code, _name in CREATIVE_COMMONS.items():
    for _version, _area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        NOTICES += [(f"CC-{_code}-{_version}", _notice) for _notice in (
            f"Licensed under CC {_code} {_version}.", f"Creative Commons {_name} {_version}",
            f"This work is licensed under a Creative Commons {_name} {_version} {_area} License.")]
NOTICES += [(_spdx, f"SPDX-License-Identifier: {_spdx}") for _spdx in sorted({n[0] for n in NOTICES} - {"All-Rights-Reserved", "BSD"})]
#: A window that contains 0.8 of a notice of its own length has a Jaccard similarity of at
#: least 0.8 / 1.2 = 0.67 with it, and shares one of 12 bands of 2 hashes with a
#: probability of 1 - (1 - 0.67**2)**12 = 0.999.
BANDS, ROWS = 12, 2


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def runs_of(words: Column, size: int) -> Column:
    """Hashes of every ``size`` word hashes in a row; none for fewer words."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))),
                       lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, size)]))


def band_keys(shingles: Column) -> Column:
    """MinHash signatures of an array of shingle hashes, as one key per band."""
    def least_of(seed):  # a second parameter of the inner function would be the shingle's position
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))

    least = [least_of(n) for n in range(BANDS * ROWS)]
    return F.array(*[F.xxhash64(F.lit(b), *least[b * ROWS:(b + 1) * ROWS]) for b in range(BANDS)])


def license_matches(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, shingle_words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """License notices in ``doc_id, text``, with the place of the fullest match.

    ``notices`` are pairs of a license and a text. Returns ``doc_id, license, first_word,
    words, containment``: a row per document and license of which some notice is
    contained to ``threshold`` or more; ties take the earliest window. A notice of fewer than
    ``shingle_words`` words has to be there in full, and one that names a version, or
    one of the GNU licenses, counts only where the text names the same. Case and
    punctuation don't count. Null and empty texts have no match. Repeated ids count as
    one document.
    """
    templates, short = _templates(docs.sparkSession, notices, shingle_words)
    known: dict[int, set[int]] = {}  # by length
    for r in templates.collect():
        known.setdefault(r.length, set()).update(r.template)
    phrases: dict[int, set[int]] = {}  # by words
    for r in short.collect():
        phrases.setdefault(r.words, set()).add(r.phrase)

    def places(hashes, wanted):
        return F.filter(F.transform(hashes, lambda s, i: F.when(s.isin(sorted(wanted)), F.struct(s.alias("phrase"), i.alias("first_word")))),
                        lambda hit: hit.isNotNull())

    # A window without any shingle of a notice contains nothing of it: only texts with one go on.
    # The generator keeps the optimizer from computing the shingles again for a filter.
    no_phrases = F.array().cast("array<struct<phrase:bigint,first_word:int>>")
    hits = bound(word_hashes(F.col("text")), lambda words: bound(runs_of(words, shingle_words), lambda shingles: F.struct(
        words.alias("text_words"), shingles.alias("shingles"), places(shingles, set().union(*known.values())).alias("hits"),
        F.concat(no_phrases, *[places(runs_of(words, n), wanted) for n, wanted in phrases.items()]).alias("phrases"))))
    candidates = materialize(docs.where("text is not null").select(
        "doc_id", F.inline(F.filter(F.array(hits), lambda text: (F.size(text.hits) > 0) | (F.size(text.phrases) > 0)))), "license-candidates")

    def starts(length):
        """Windows of a notice's length that overlap a shingle of such a notice."""
        own = F.filter("hits", lambda hit: hit.phrase.isin(sorted(known[length])))
        first = F.array_distinct(F.flatten(F.transform(own, lambda hit: F.sequence(
            F.greatest(hit.first_word - (length - 1), F.lit(0)),
            F.greatest(F.least(hit.first_word, F.size("shingles") - length), F.lit(0))))))
        return F.transform(first, lambda i: F.struct(F.lit(length).alias("length"), i.alias("first_word")))

    no_windows = F.array().cast("array<struct<length:int,first_word:int>>")
    # The version may stand a few words later than in the notice.
    windows = (candidates.select("doc_id", "text_words", "shingles", F.inline(F.concat(no_windows, *map(starts, sorted(known)))))
               .select("doc_id", "first_word", "length", F.slice("shingles", F.col("first_word") + 1, F.col("length")).alias("window"),
                       F.slice("text_words", F.col("first_word") + 1, F.col("length") + 2 * shingle_words - 1).alias("around")))
    banded = windows.select("*", F.explode(F.array_distinct(band_keys(F.col("window")))).alias("band"))
    index = templates.select("license", "template", "length", "marks", F.explode(F.array_distinct(band_keys(F.col("template")))).alias("band"))
    contained = F.size(F.array_intersect("template", "window")) / F.size("template")
    found = (banded.join(F.broadcast(index), ["length", "band"]).withColumn("containment", contained)
             .where((F.col("containment") >= threshold) & (F.size(F.array_except("marks", runs_of(F.col("around"), 2))) == 0))
             .select("doc_id", "license", "first_word", (F.col("length") + shingle_words - 1).alias("words"), "containment"))
    exact = (candidates.select("doc_id", F.inline("phrases")).join(F.broadcast(short), "phrase")
             .select("doc_id", "license", "first_word", "words", F.lit(1.0).alias("containment")))
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("before"), "words")).alias("best")
    return (found.unionByName(exact).groupBy("doc_id", "license").agg(best)
            .select("doc_id", "license", (-F.col("best.before")).cast("long").alias("first_word"),
                    F.col("best.words").cast("long").alias("words"), F.col("best.containment").alias("containment")))


def _templates(spark: SparkSession, notices: list[tuple[str, str]], shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Notices as shingles with their marks, and those too short for a shingle as one hash.

    Marks are the word pairs that tell near-equal notices apart: a number with the word
    before it, and what follows "GNU".
    """
    table = (spark.createDataFrame(notices, "license string, notice string")
             .select("license", words_of(F.col("notice")).alias("spelled"), word_hashes(F.col("notice")).alias("hashes")))
    pairs = F.transform(runs_of(F.col("hashes"), 2), lambda pair, i: F.when(
        (F.get("spelled", i) == "gnu") | F.get("spelled", i + 1).rlike(r"^v?\d+$"), pair))
    long = (table.where(F.size("hashes") >= shingle_words)
            .select("license", F.array_distinct(runs_of(F.col("hashes"), shingle_words)).alias("template"),
                    F.filter(pairs, lambda pair: pair.isNotNull()).alias("marks"))
            .withColumn("length", F.size("template")))
    phrase = F.coalesce(*[F.when(F.size("hashes") == n, F.get(runs_of(F.col("hashes"), n), F.lit(0))) for n in range(1, shingle_words)], F.lit(None).cast("long"))
    short = (table.where((F.size("hashes") > 0) & (F.size("hashes") < shingle_words))
             .select("license", phrase.alias("phrase"), F.size("hashes").alias("words")))
    return long, short
