"""Reports on connected users, against brute force on small inputs and stored tables."""

import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from eventide.plans import bursts, catalog, network

from .helpers import SCHEMA


def grouped_users(rows, threshold):
    """(start, type) -> (cnt, users, groups, largest), merging sets link by link."""
    events = defaultdict(list)
    for _, a, b, ts, kind in rows:
        if ts is not None:
            events[ts - ts % 60, kind].append((a, b))
    out = {}
    for key, pairs in events.items():
        if len(pairs) <= threshold:
            continue
        group = {u: {u} for pair in pairs for u in pair if u is not None}
        for a, b in pairs:
            if b is not None and group[a] is not group[b]:
                small, large = sorted((group[a], group[b]), key=len)
                large |= small
                for user in small:
                    group[user] = large
        groups = {id(g): len(g) for g in group.values()}
        out[key] = (len(pairs), len(group), len(groups), max(groups.values()))
    return out


def ranked(rows):
    """PageRank by solving the linear equations."""
    users = sorted({u for r in rows for u in r[1:3] if u is not None})
    place = {u: i for i, u in enumerate(users)}
    n = len(users)
    flow = np.zeros((n, n))
    for _, a, b, _, _ in rows:
        if b is not None:
            flow[place[b], place[a]] += 1
    sent = flow.sum(axis=0)
    flow = np.where(sent > 0, flow / np.where(sent > 0, sent, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def peeled(rows):
    """Core numbers by taking away, again and again, the user with the fewest neighbours left."""
    near = {u: set() for r in rows for u in r[1:3] if u is not None}
    for _, a, b, _, _ in rows:
        if b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    count, core, depth = {u: len(others) for u, others in near.items()}, {}, 0
    while near:
        user = min(near, key=lambda u: len(near[u]))
        depth = max(depth, len(near[user]))
        core[user] = (count[user], depth)
        for other in near.pop(user):
            near[other].discard(user)
    return core


def cores(df):
    return {r.user_id: (r.n_neighbours, r.core) for r in df.collect()}


def stored(folder):
    frame = pd.read_parquet(os.path.join(folder, "interactions.parquet"))
    frame = frame[["seq", "user_a", "user_b", "ts_s", "type"]].astype(object)
    return list(frame.where(frame.notna(), None).itertuples(index=False, name=None))


def conversations(df):
    return {(r.window_start, r.type): (r.cnt, r.n_users, r.n_groups, r.largest_group) for r in df.collect()}


def test_conversations_follow_long_chains(spark):
    # Minute 0: a chain of 40 users, one pair apart, a user without target and
    # one linked to itself; the same users in minute 1 with a null type.
    rows = [(i, i + 1, i, 5, "RT") for i in range(1, 40)]
    rows += [(50, 900, 901, 6, "RT"), (51, 902, None, 6, "RT"), (52, 903, 903, 6, "RT"), (53, 900, 901, 6, "RT")]
    rows += [(60, 1, 2, 61, None), (61, 3, 2, 62, None), (62, 5, None, 63, None), (63, 1, 2, None, None)]
    got = conversations(network.burst_conversations(spark.createDataFrame(rows, SCHEMA), threshold=2))
    assert got == grouped_users(rows, 2)
    assert got == {(0, "RT"): (43, 44, 4, 40), (60, None): (3, 4, 2, 3)}


def test_conversations_without_links_or_bursts(spark):
    rows = [(i, i, None, 5, "RT") for i in range(3)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert conversations(network.burst_conversations(frame, threshold=2)) == {(0, "RT"): (3, 3, 3, 1)}
    assert conversations(network.burst_conversations(frame, threshold=3)) == {}


def test_influence_solves_the_equations(spark):
    # Two users answering each other, a chain into them, a user linked to
    # itself, repeated links, and users without targets.
    pairs = [(1, 2), (2, 1), (3, 1), (4, 3), (4, 3), (4, 5), (6, 6), (7, None), (8, 7), (9, 2)]
    rows = [(i, a, b, None, None) for i, (a, b) in enumerate(pairs)]
    rows += [(100 + i, 20 + i, 1, 5, "RT") for i in range(30)]
    got = {r.user_id: r.score for r in network.influence_rank(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = ranked(rows)
    assert got.keys() == expected.keys()
    assert all(abs(got[u] / expected[u] - 1) < 1e-3 for u in expected)


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    for report in (network.burst_conversations, network.influence_rank, network.adoption_curve, network.spread_tree, network.user_cores, bursts.burst_lift):
        assert report(frame).collect() == []


def test_lift_looks_back_exactly_one_hour(spark):
    # Minute 60 bursts; the second before the hour does not count, its first does.
    times = [3600] * 101 + [-1, 0, 0, 3599] + [7260] * 102
    rows = [(i, 1, 2, ts, "RT") for i, ts in enumerate(times)] + [(900 + i, 1, 2, 60, "MT") for i in range(101)]
    got = {(r.window_start, r.type): (r.cnt, r.prior_cnt, r.lift) for r in bursts.burst_lift(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(3600, "RT"): (101, 3, 2020.0), (7260, "RT"): (102, 0, None), (60, "MT"): (101, 0, None)}


def test_adoption_counts_users_once(spark):
    data = [(1, 5, "RT"), (1, 6, "RT"), (2, 7, "RT"), (1, 65, "RT"), (3, 66, "RT"), (1, 65, None), (4, None, "RT"), (2, 100_000, "RT")]
    rows = [(i, user, None, ts, kind) for i, (user, ts, kind) in enumerate(data)]
    got = Counter(tuple(r) for r in network.adoption_curve(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == Counter([(0, 60, "RT", 2, 2, 2), (60, 120, "RT", 2, 1, 3), (60, 120, None, 1, 1, 1), (99_960, 100_020, "RT", 1, 0, 3)])


def test_spread_follows_long_chains(spark):
    # Each of 70 users answers the one before; then a loop, an answer to oneself and to users who act later or never.
    rows = [(i, i, i - 1 if i else None, 10, "RT") for i in range(70)] + [(70, 0, 69, 11, "RT"), (71, 5, 2, None, "RT")]
    rows += [(80, 100, 101, 20, None), (81, 101, 100, 20, None), (82, 102, 102, 5, "RT"), (83, 103, 999, 5, "RT")]
    found = {tuple(r) for r in network.spread_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    chain = {(i, 10, i - 1 if i else None, 0, i) for i in range(70)}
    assert found == chain | {(100, 20, None, 100, 0), (101, 20, 100, 100, 1), (102, 5, None, 102, 0), (103, 5, None, 103, 0)}


def test_cores_peel_the_network(spark):
    # Five users who all know each other, a chain and a star around one of them, repeats in both directions.
    pairs = [(a, b) for a in range(5) for b in range(a)] + [(0, 4), (4, 5), (5, 6), (6, 7), (7, 8)]
    pairs += [(4, 100 + i) for i in range(30)] + [(50, 50), (51, None), (100, 101)]
    rows = [(i, a, b, None, None) for i, (a, b) in enumerate(pairs)]
    found = cores(network.user_cores(spark.createDataFrame(rows, SCHEMA)))
    assert found == peeled(rows)
    assert found[4] == (35, 4) and found[7] == (2, 1) and found[100] == (2, 2) and found[50] == found[51] == (0, 0)


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = stored(path)
    assert conversations(catalog.burst_conversations(spark, path)) == grouped_users(rows, 100)
    expected = ranked(rows)
    got = {r.user_id: r.score for r in catalog.influence_rank(spark, path).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[u] / expected[u] - 1) for u in expected) < 1e-3
    assert cores(catalog.user_cores(spark, path)) == peeled(rows)
