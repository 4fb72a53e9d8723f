"""Benchmark passages against a search of every window in every document."""

import hashlib
import random
import re

from eventide.llm import decontamination, queries

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lowered)


def _brute_force(docs, items, window=10):
    """Per document: number of words, places of words hit, items found."""
    found = []
    for doc_id, text in docs:
        words, hit, ids = _words(text), set(), set()
        for item_id, item in items:
            wanted = _words(item)
            size = min(window, len(wanted))
            runs = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if size and tuple(words[at : at + size]) in runs:
                    hit |= set(range(at, at + size))
                    ids.add(item_id)
        found.append((doc_id, len(words), tuple(sorted(hit)), tuple(sorted(ids - {None}))))
    return sorted(found, key=repr)


def _found(spark, docs, items, **settings):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as item_id", "2 as words", "3 as at")
    items = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "1 as doc_id", "2 as window")
    rows = decontamination.find_passages(docs, items, **settings).collect()
    spans = [tuple(p for s in r.spans for p in range(s.start, s.start + s.length)) for r in rows]
    return sorted(((r.doc_id, r.n_words, s, tuple(sorted(r.item_ids))) for r, s in zip(rows, spans)), key=repr)


def _cases():
    dice = random.Random(7)
    text = lambda n, of=6: " ".join(dice.choice("abcdefgh"[:of]) for _ in range(n))
    items = [(i, text(dice.choice([2, 4, 10, 13, 30]), 4 + i % 4)) for i in range(12)]
    items += [(3, text(12)), (None, text(11, 8)), (20, None), (21, "... !"), (22, "Ünï A1 b2"), (23, items[5][1])]
    docs = [(i, text(dice.choice([0, 1, 3, 9, 10, 60]))) for i in range(30)]
    docs += [(100 + i, f"x {item} y, {item}!") for i, (_, item) in enumerate(items) if item]
    docs += [(5, "A b C"), (None, items[4][1]), (None, None), (7, ""), (8, "ÜNÏ a1 b2 ünï"), (9, "Ünï\ta1-B2")]
    docs += [(50, f"{text(20_000, 8)} {items[6][1]}")] * 2
    return docs, items


def test_passages_equal_brute_force(spark):
    docs, items = _cases()
    assert _found(spark, docs, items) == _brute_force(docs, items)
    assert _found(spark, docs, items, window=6, shingle=4) == _brute_force(docs, items, window=6)


def test_benchmarks_beyond_one_broadcast_take_more_scans(spark, monkeypatch):
    docs, items = _cases()
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 40)
    assert _found(spark, docs, items) == _brute_force(docs, items)


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b c")]) == []
    assert _found(spark, [(1, "a b c")], []) == [(1, 3, (), ())]


def test_query_counts_words_and_lists_items_as_text(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"so {passage} it was"), (2, "clean"), (3, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(9, passage), (10, passage.upper()), (11, "something else")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_passages(spark, str(tmp_path)).collect()}
    listed, none = (hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b""))
    assert found == {1: (15, 12, 2, listed, True), 2: (1, 0, 0, none, False), 3: (0, 0, 0, none, False)}
