"""Find licence notices in documents.

Texts and notices become hashes of five-word shingles.  Overlapping windows as
long as a notice get MinHash values, one per band, and a window that shares
any band with a notice is compared with it shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import literal_table

# Notices as their authors publish them: name, text.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
SHINGLE = 5
# Each band is the least of all shingle hashes after an exclusive or with its
# seed.  Seeds differ in the top four bits, so bands pick different shingles.
BANDS = 16
SEEDS = [((band << 60) ^ 0x5DEECE66D1234567) - (1 << 63) for band in range(BANDS)]


def shingle_hashes(text: str) -> Column:
    """Hash of every run of five words; words are letters and digits, lower-cased."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The words are bound once, as the only element of an array.
    each = lambda w: F.when(
        F.size(w) >= SHINGLE,
        F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])),
    )
    return F.get(F.transform(F.array(words), each), 0)


def band_values(hashes: Column) -> Column:
    """The MinHash value of every band over an array of shingle hashes."""
    seeds = F.array(*[F.lit(s).cast("bigint") for s in SEEDS])
    return F.transform(seeds, lambda s: F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(s))))


def size_class(shingles: int) -> int:
    """The least of 1, 2, 3, 4, 5, 7, 9, 12, ... (steps of at most a quarter, rounded up) that holds ``shingles``."""
    size = 1
    while size < shingles:
        size += max(1, (size + 2) // 4)
    return size


def find_notices(
    docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES, containment: float = 0.8, id_col: str = "doc_id"
) -> DataFrame:
    """Notices found in each document: id, license, notice, containment, first_shingle.

    A notice is found when some window holds at least ``containment`` of its
    distinct shingles; the row gives the best window's share and its first
    word's place.  Windows start every quarter of a notice's length and reach
    as much further, so a notice lies wholly inside one; its similarity to
    that window is then at least 0.45, and one of 16 bands agrees with a
    probability above 0.9999.  Null texts and those of fewer than five words
    hold no notice, and notices that short are refused.  Rows that share an id
    count as one document.
    """
    spark = docs.sparkSession
    known = literal_table(spark, ("license", "notice"), notices).withColumn("shingles", shingle_hashes("notice"))
    known = known.withColumn("shingles", F.array_distinct("shingles")).withColumn("bands", band_values(F.col("shingles")))
    # As many rows as the caller lists notices.
    listed = known.collect()
    if any(not n.shingles for n in listed):
        raise ValueError("a notice needs at least five words")
    sizes = sorted({size_class(len(n.shingles)) for n in listed})
    rows = [
        (n.license, n.notice, size_class(len(n.shingles)), band, value, n.shingles)
        for n in listed
        for band, value in enumerate(n.bands)
    ]
    keys = literal_table(spark, ("license", "notice", "of_size", "of_band", "of_value", "wanted"), rows)

    # A band value names the shingle it comes from, so only windows around one
    # of the notices' own can share a band.
    telling = F.array(*[F.lit(h).cast("bigint") for h in sorted({v ^ SEEDS[i] for n in listed for i, v in enumerate(n.bands)})])
    hashes = F.transform(F.array(shingle_hashes("text")), lambda h: F.when(F.arrays_overlap(h, telling), h))
    texts = docs.select(F.col(id_col).alias("id"), F.get(hashes, 0).alias("hashes"))
    # Not a filter, which Spark would push down and hash every text twice.
    places = F.transform("hashes", lambda h, i: F.when(F.array_contains(telling, h), i))
    places = F.when(F.col("hashes").isNotNull(), F.array(F.filter(places, lambda i: i.isNotNull())))
    texts = texts.select("id", "hashes", F.explode(places).alias("places"))
    texts = texts.select("*", F.explode(F.array(*[F.lit(s) for s in sizes])).alias("size"))

    step = F.greatest(F.lit(1), F.expr("cast(size div 4 as int)"))
    width = F.col("size") + step - 1
    around = lambda i: F.sequence(F.greatest(F.lit(0), F.ceil((i - width + 1) / step).cast("int")), F.floor(i / step).cast("int"))
    starts = F.array_distinct(F.flatten(F.transform("places", around)))

    def window(number: Column) -> Column:
        held = F.slice("hashes", number * step + 1, width)
        return F.struct((number * step).alias("start"), held.alias("held"), band_values(held).alias("bands"))

    windows = texts.select("id", "size", F.explode(F.transform(starts, window)).alias("w"))
    bands = windows.select("id", "size", "w.start", "w.held", F.posexplode("w.bands").alias("band", "value"))
    met = bands.join(
        F.broadcast(keys), (F.col("size") == F.col("of_size")) & (F.col("band") == F.col("of_band")) & (F.col("value") == F.col("of_value"))
    )
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    found = met.select("id", "license", "notice", "start", share.alias("share")).where(F.col("share") >= containment)
    best = F.max(F.struct("share", (-F.col("start")).alias("back"))).alias("best")
    return found.groupBy("id", "license", "notice").agg(best).select(
        F.col("id").alias(id_col), "license", "notice", F.col("best.share").alias("containment"), (-F.col("best.back")).alias("first_shingle")
    )
