"""Find license notices in documents with Spark expressions only (MinHash over windows, then exact containment).

Texts are read as words without case and punctuation, in shingles of five. A
notice may be one sentence or a page, so windows come in several lengths (1, 8,
64, ... shingles). A template is looked for with the longest windows of which one
must lie wholly inside any copy of it. A document's windows overlap by half, a
template has one at every place; so a copy holds a window that equals one of the
template's, and two windows that share four fifths of their shingles meet in one of four
bands with a probability of 1 - 0.2 ** 4, or 99.8 %. What meets is checked on the
whole text: how many of the template's shingles does it hold?
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 4
#: Window lengths in shingles.
WINDOWS = (1, 8, 64, 512)

#: Standard notices of common licenses, by SPDX identifier.
NOTICES: Mapping[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once even where lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def starts(items: Column, length: int, step: int) -> Column:
    """Where stretches of ``length`` items begin, one every ``step``."""
    places = F.sequence(F.lit(1), F.size(items) - (length - 1), F.lit(step))
    return F.when(F.size(items) >= length, places).otherwise(F.array().cast("array<int>"))


def words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column) -> Column:
    """A hash of each shingle of a text."""
    return bound(words(text), lambda w: F.transform(starts(w, SHINGLE, 1), lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(-1, SHINGLE - 1)])))


def shingles(text: Column) -> Column:
    """All shingles of a text, each as its words joined by a space; none if it has fewer words."""
    return bound(words(text), lambda w: F.transform(starts(w, SHINGLE, 1), lambda i: F.concat_ws(" ", F.slice(w, i, SHINGLE))))


def band_keys(hashes: Column, length: int, step: int) -> Column:
    """A key for each band of each window of ``length`` hashes, one window every ``step``; the keys of other lengths differ."""
    if length == 1:
        return hashes
    random = Random(length)

    def band(number: int) -> Column:
        # Hashes are random already, so a random mask is enough to put them in another order.
        mask, name = (random.getrandbits(63) for _ in range(2))
        permuted = F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(mask)))
        return bound(permuted, lambda p: F.transform(starts(p, length, step), lambda i: F.array_min(F.slice(p, i, length)).bitwiseXOR(F.lit(name))))

    return F.concat(*map(band, range(BANDS)))


def window_length(n_shingles: Column) -> Column:
    """The longest window of which, at a distance of half its length, one lies inside any ``n_shingles``."""
    return F.greatest(*[F.when(n_shingles >= w + w // 2 - 1, w).otherwise(1) for w in WINDOWS])


def notice_table(spark: SparkSession, notices: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """license, notice (number), its shingles and the length of the windows to look for it with."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, texts in notices.items() for text in texts]
    return (
        spark.range(1)
        .select(F.posexplode(F.array(*rows)).alias("notice", "row"))
        .select("notice", "row.license", shingles(F.col("row.text")).alias("shingles"), shingle_hashes(F.col("row.text")).alias("hashes"))
        .where(F.size("shingles") > 0)
        .withColumn("length", window_length(F.size("shingles")))
    )


def find_licenses(documents: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, least: float = 0.8) -> DataFrame:
    """The licenses whose notices a document holds.

    Returns doc_id, license and containment (the largest share of a notice's
    shingles that the text holds, ``least`` or more), a row for each license
    found. Documents without a notice have no row, and nor has a null text or a
    row without doc_id; rows that share a doc_id are taken together. Other columns
    are ignored. Notices of fewer than five words are never found.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    templates = notice_table(spark, notices)
    lengths = sorted(r.length for r in templates.select("length").distinct().collect())
    if not lengths:
        return texts.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment")).limit(0)

    def all_keys(hashes: Column) -> Column:
        return F.concat(*[band_keys(hashes, length, max(1, length // 2)) for length in lengths])

    wanted = reduce(
        DataFrame.unionByName,
        [
            templates.where(F.col("length") == length).select("notice", F.explode(bound(F.col("hashes"), lambda h: band_keys(h, length, 1))).alias("key"))
            for length in lengths
        ],
    ).distinct()
    candidates = texts.select("doc_id", F.explode(bound(shingle_hashes(F.col("text")), all_keys)).alias("key")).join(wanted, "key").select("doc_id", "notice").distinct()
    held = F.size(F.array_intersect("shingles", "own")) / F.size(F.array_distinct("shingles"))
    return (
        candidates.groupBy("doc_id")
        .agg(F.collect_list("notice").alias("notices"))
        .join(texts, "doc_id")
        .select("doc_id", F.explode("notices").alias("notice"), shingles(F.col("text")).alias("own"))
        .join(templates, "notice")
        .select("doc_id", "license", held.alias("containment"))
        .where(F.col("containment") >= least)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )
