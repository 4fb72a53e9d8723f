"""Exact and near duplicates against brute force."""

import hashlib
import re

import numpy as np
import xxhash

from eventide.llm import exact_duplicates, near_duplicates
from eventide.operators.components import connected_components

TEXTS = [
    (1, "a  b\tc"),
    (2, "a b c"),
    (3, None),
    (4, ""),
    (5, "A b c"),
    (2, "a b c"),
    (None, "a b c "),
    (None, " "),
    (6, "one two three four five " * 3000),
    (7, "one two  three four five " * 3000),
]


def _docs(spark, rows=TEXTS):
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as keep_id", "2 as digest")


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_equal_texts_keep_the_smallest_id(spark):
    for bits in (256, 4):  # four bits make different texts share a digest
        found = exact_duplicates.duplicate_groups(_docs(spark), digest_bits=bits).collect()
        assert len(found) == len(TEXTS)
        by_text = {}
        for doc_id, text in TEXTS:
            by_text.setdefault(hashlib.sha256(_plain(text).encode()).hexdigest(), []).append(doc_id)
        for row in found:
            ids = by_text[row.text_sha256]
            assert row.group_size == len(ids)
            assert row.keep_id == min((i for i in ids if i is not None), default=None)
        assert sum(r.kept for r in found) == len(by_text)


def test_later_batches_remember_earlier_texts(spark, tmp_path):
    batches = [[(5, "a b"), (6, "c"), (7, "d")], [(1, "a  b"), (2, "e"), (3, "e"), (4, None)], [(0, "e"), (9, ""), (8, "f")]]
    expected = [{(5, 5, True), (6, 6, True), (7, 7, True)}, {(1, 5, False), (2, 2, True), (3, 2, False), (4, 4, True)}]
    expected += [{(0, 2, False), (9, 4, False), (8, 8, True)}]
    for bits in (256, 4):
        memory = str(tmp_path / str(bits))
        for number in (0, 1, 1, 2):  # one batch is repeated
            docs = spark.createDataFrame(batches[number], "doc_id bigint, text string")
            found = exact_duplicates.duplicate_groups(docs, digest_bits=bits, memory=memory, batch=number).collect()
            assert {(r.doc_id, r.keep_id, r.kept) for r in found} == expected[number]


def test_dropping_duplicates_keeps_one_whole_row(spark):
    kept = exact_duplicates.drop_duplicates(_docs(spark))
    assert kept.columns == ["doc_id", "text", "keep_id", "digest"]
    assert kept.count() == len({_plain(t) for _, t in TEXTS})
    assert exact_duplicates.drop_duplicates(_docs(spark, [])).count() == 0


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    for text in (None, "", "One", "one two", "Uno dos TRES cuatro É", "x y " * 50):
        assert near_duplicates.fingerprint(text) % (1 << 64) == _fingerprint(text)


def test_links_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TREE_SIZE", 16)  # so that shards are split
    draw = np.random.default_rng(3)
    centres = draw.integers(-(2**63), 2**63 - 1, 12)
    values = set(map(int, centres)) | {0, -1}
    for centre in centres:
        for _ in range(25):
            flips = draw.choice(64, draw.integers(1, 6), replace=False)
            values.add(int(np.int64(centre) ^ np.bitwise_xor.reduce(np.int64(1) << flips.astype(np.int64))))
    values = sorted(values)
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 3:
                group[max(root(a), root(b))] = min(root(a), root(b))
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp bigint"))
    found = {r.node: r.component for r in connected_components(links.distinct()).collect()}
    for v in values:
        assert found.get(v, v) == root(v)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    found = connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_near_duplicate_groups_and_dropping(spark):
    rows = [*TEXTS, (8, "one two three four five " * 2999)]
    groups = near_duplicates.near_duplicate_groups(_docs(spark, rows)).collect()
    assert len(groups) == len(rows)
    by_id = {r.doc_id: r for r in groups if r.doc_id is not None}
    assert by_id[3].fingerprint == "0" * 16 and by_id[3].component_id == by_id[4].component_id == 3
    assert by_id[6].component_id == by_id[7].component_id == by_id[8].component_id == 6
    kept = near_duplicates.drop_near_duplicates(_docs(spark, rows))
    assert kept.count() == len({r.component_id for r in groups})
    assert near_duplicates.near_duplicate_groups(_docs(spark, [])).count() == 0
