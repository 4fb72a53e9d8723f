"""URL rules, licence notices, source mixing and packing against brute force."""

import math
import re

import numpy as np

from eventide.llm import licenses, mixing, packing, url_filter

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]
URLS = [
    "http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "http://example.org/en/2", "http://notexample.org/es/1",
    "http://x.com/de/#f", "http://x.com/DE/", "http://org", "org/es/", "", None, "http://a.b://example.org/es/",
    "x://a.example.org/es/" + "y" * 50_000, "http://a.example.org/es/1",
]


def _judge(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_the_longest_rule_judges_every_url(spark):
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(URLS)], "page_id bigint, url string, verdict int")
    rules = spark.createDataFrame([*RULES, (None, "org", "/")], "verdict string, host string, path string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {i: _judge(u) for i, u in enumerate(URLS)}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(URLS)


def test_notices_are_found_inside_longer_texts(spark):
    filler = " ".join(f"word{i}" for i in range(500))
    texts = [licenses.NOTICES[6][1], f"{filler} {licenses.NOTICES[8][1]} {filler}", filler, None, "", "MIT License", f"({licenses.NOTICES[2][1].upper()})"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'x' as license")
    found = {(r.doc_id, r.license, r.containment) for r in licenses.find_notices(docs).collect()}
    assert found == {(0, "GPL-3.0", 1.0), (1, "MIT", 1.0), (6, "BSD", 1.0)}


def test_notices_of_related_licences_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    isc = "Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee is hereby granted"
    texts = [
        ("GPL", gnu.format("")),
        ("LGPL", gnu.format("Lesser ")),
        ("AGPL", gnu.format("Affero ")),
        ("ISC", isc.format("/or") + ", provided that the above copyright notice and this permission notice appear in all copies."),
        ("ISC", isc.format("") + ", provided that the above copyright notice and this permission notice appear in all copies."),
        ("CC0-1.0", "To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to This Work."),
        ("CC0-1.0", "the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
        ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_notices(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(texts)]


def test_an_altered_notice_counts_from_the_containment_on(spark):
    words = licenses.NOTICES[2][1].split()
    # Changing the last word costs one shingle of nine, a middle one five.
    docs = spark.createDataFrame([(1, " ".join(words[:-1] + ["x"])), (2, " ".join(words[:6] + ["x"] + words[7:]))], "doc_id bigint, text string")
    assert [r.doc_id for r in licenses.find_notices(docs).collect()] == [1]


def test_mix_meets_targets_and_limits(spark):
    draw = np.random.default_rng(5)
    rows = [(i, "w " * int(n), f"s{i % 4}" if i % 7 else None) for i, n in enumerate(draw.integers(0, 60, 2000))] + [(5, "a b", "empty"), (5, None, "blank")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = mixing.mix_sources(docs).toPandas()
    assert len(mix) == len(rows) and (mix.taken <= 2 * mix["size"]).all()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, budget = set(), 1.5 * sum(sizes.values())
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        above = {s for s in order if s not in full and level * weight[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for source, part in mix.groupby(mix.source.fillna("-")):
        source = None if source == "-" else source
        target = 2 * sizes[source] if source in full else level * weight[source]
        assert math.isclose(part.target.iloc[0], target, abs_tol=1e-6)
        assert abs(part.taken.sum() - target) <= 60
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    key = ["doc_id", "source", "size", "taken"]
    assert mix[key].sort_values(key).values.tolist().__repr__() == again[key].sort_values(key).values.tolist().__repr__()
    assert mixing.mixed_documents(docs).count() == mix.copies.sum()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packing_places_every_word_once(spark):
    rows = [(i, "w " * (i * 37 % 900)) for i in range(300)] + [(None, None), (7, "w " * 20_000), (7, "")]
    placed = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    assert placed.length.sum() == sum(len((t or "").split()) + 1 for _, t in rows)
    for _, sequence in placed.groupby("bin"):
        sequence = sequence.sort_values("position")
        assert sequence.position.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        fitting = [c for c in packing.CAPACITIES if c >= sequence.length.sum()]
        assert (sequence.capacity == min(fitting)).all()
    room = placed.drop_duplicates("bin").capacity.sum()
    assert placed.length.sum() / room > 0.97
    assert packing.pack_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
