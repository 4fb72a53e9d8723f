"""Block-wise running aggregates against plain Python on small tables."""

import random

import pytest

from eventide.operators import scan
from eventide.operators.coverage import coverage_segments_multi
from eventide.operators.scan import keyed_running_sums, running_aggregate, running_by_key


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_keyed_running_sums_cross_blocks(spark, block):
    rng = random.Random(block)
    rows = []
    for key in ("a", None, "b"):
        for pos in sorted(rng.sample(range(-20, 50), 15)):
            rows.append((key, pos, rng.randint(-3, 3)))
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    got = {(r.k, r.pos): (r.v, r.next_pos) for r in keyed_running_sums(df, ["k"], "pos", ["v"], block).collect()}
    want = {}
    for key in ("a", None, "b"):
        mine = [(p, v) for k, p, v in rows if k == key]
        total = 0
        for i, (p, v) in enumerate(mine):
            total += v
            want[(key, p)] = (total, mine[i + 1][0] if i + 1 < len(mine) else None)
    assert got == want


@pytest.mark.parametrize("how", ["max", "min", "sum"])
@pytest.mark.parametrize("exclusive", [True, False])
def test_running_aggregate(spark, how, exclusive):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(0, 100)])) for i in range(60)]
    df = spark.createDataFrame(rows, "o bigint, v bigint")
    got = {r.o: r.out for r in running_aggregate(df, "o", "v", "out", how=how, exclusive=exclusive, block_width=7).collect()}
    for o, _ in rows:
        seen = [v for p, v in rows if (p < o if exclusive else p <= o) and v is not None]
        if how == "sum":
            expect = sum(seen)
        else:
            expect = (max if how == "max" else min)(seen) if seen else None
        assert got[o] == expect


@pytest.mark.parametrize("exclusive", [True, False])
def test_running_by_key_spreads_a_hot_key(spark, exclusive):
    rng = random.Random(9)
    rows = [(rng.choice(["hot", "hot", "hot", "x", None]), f"f{i // 90}", i % 90, rng.choice([None, i, 5])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, f string, n int, v bigint").selectExpr("k", "struct(f, n) AS place", "v")
    found = running_by_key(df, ["k"], "place", {"top": ("max", "v"), "total": ("sum", "v")}, exclusive).collect()
    seen, expected = {}, {}
    for key, f, n, value in rows:
        before = list(seen.setdefault(key, []))
        seen[key] += [value] if value is not None else []
        known = before if exclusive else seen[key]
        expected[f, n] = key, max(known, default=None), sum(known)
    assert {tuple(r.place): (r.k, r.top, r.total) for r in found} == expected


def test_larger_tables_are_cut_into_more_blocks(spark, monkeypatch):
    """Otherwise the memory of one task grows with the table."""
    saved = {}
    store = scan.stored
    monkeypatch.setattr(scan, "stored", lambda df, name: saved.setdefault(name, store(df, name)))
    monkeypatch.setattr(scan, "BLOCK_ROWS", 50, raising=False)
    df = spark.range(2000).selectExpr("'hot' AS k", "id AS place", "1L AS v")
    found = running_by_key(df, ["k"], "place", {"total": ("sum", "v")})
    assert found.where("total = place + 1").count() == 2000
    sizes = [r["count"] for r in saved["blocks"].groupBy("_blk").count().collect()]
    assert len(sizes) > 30 and max(sizes) < 150


def test_coverage_reads_its_intervals_once_when_cached(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    rows = [("a", 0, 5000), ("a", 3, 9), ("a", 3, 9), (None, 4, 4), ("b", 2, 1), ("b", None, 7)]
    intervals = spark.createDataFrame(rows, "k string, lo bigint, hi bigint")
    kinds = [("n", "lo", "hi"), ("short", "lo", "lo")]
    plain = coverage_segments_multi(intervals, ["k"], kinds).collect()
    cached = []
    found = coverage_segments_multi(intervals.mapInPandas(counted, intervals.schema), ["k"], kinds, cached=cached).collect()
    assert read.value == len(rows)
    assert sorted(found, key=repr) == sorted(plain, key=repr)
    assert [table.is_cached for table in cached] == [True]
    cached[0].unpersist()
