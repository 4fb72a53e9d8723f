"""Conversation repair and prefix tries against brute force."""

import random
import re
from heapq import heappop, heappush

import pytest

from eventide.llm import conversation_repair, prefix_trie
from eventide.llm.conversation_repair import Turn

SOUND = re.compile("(s?(ua)+)?")
BEGUN = re.compile("(s?(ua)*u?)?")


def _every_repair(turns):
    """Least (cost, edits) among all lists of edits, tried in order of cost."""
    heap, best = [(0, "", 0, "")], None
    while not best or heap[0][0] <= best[0]:
        cost, edits, at, roles = heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            best = min(best or (cost, edits), (cost, edits))
        if not BEGUN.fullmatch(roles):
            continue
        if at < len(turns):
            turn = turns[at]
            heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if turn.fault in (None, "truncated"):
                extra = 3 if turn.fault else 0
                heappush(heap, (cost + extra, edits + "K", at + 1, roles + (turn.initial or "?")))
                for role in "ua":
                    heappush(heap, (cost + extra + 3, edits + "R", at + 1, roles + role))
        for role in "ua":
            heappush(heap, (cost + 3, edits + "I", at, roles + role))
    return best


@pytest.mark.parametrize("block", [256, 2])
def test_repairs_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    dice = random.Random(3)
    faults = [None, None, None, "blank", "duplicate", "truncated"]
    for _ in range(600):
        turns = [Turn(dice.choice(["s", "u", "a", "u", "a", "x", ""]), dice.choice(faults)) for _ in range(dice.randrange(6))]
        assert conversation_repair.repair(turns) == _every_repair(turns)


# Chat turns made up for the tests.
CHATS = [
    (1, 0, "user", "Hello."),
    (1, 1, "assistant", "Hi!"),
    (2, 0, "user", "Hello."),
    (2, 0, "user", "Hello."),
    (2, 3, "assistant", "It is"),
    (3, None, None, None),
    (3, 5, "user", " \t"),
    (4, 0, "assistant", "Yes."),
    (5, 1, "tool", "x."),
    (None, 1, "user", "Who?"),
]
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_repaired_conversations(spark):
    turns = spark.createDataFrame(CHATS, SCHEMA).selectExpr("*", "1 as gaps", "2 as cost")
    rows = conversation_repair.repair_conversations(turns).collect()
    found = {r.conv_id: (*tuple(r)[1:8], [tuple(t) for t in r.repaired]) for r in rows}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hello."), ("assistant", "Hi!")]),
        2: (2, 0, 1, 1, 1, 7, "KDK", [("user", "Hello."), ("assistant", "It is")]),
        3: (0, 2, 0, 0, 1, 8, "DD", []),
        4: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Yes.")]),
        5: (0, 0, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 0, 0, 3, "KI", [("user", "Who?"), ("assistant", "")]),
    }
    assert conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_is_repaired_whole(spark):
    rows = [(1, i, "user", f"{i} " + "word " * 400 + ".") for i in range(1_001)]
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert found.cost == 3 * 501 and found.audit == "KI" + "KR" * 500


def _trie(chats, everyone=()):
    """Every node, by all beginnings of all conversations."""
    lists = {c: [] for c in everyone}
    for conv, turn, role, text in sorted(chats, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv is not None:
            lists.setdefault(conv, []).append((role or "", text or ""))
    nodes = {}
    for conv, turns in sorted(lists.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)

    def row(path):
        below = [p for p in nodes if p[: len(path)] == path]
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes) for p in below)
        ends = [c for c in nodes[path] if len(lists[c]) == len(path)]
        parent = nodes[path[:-1]][0] if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        return nodes[path][0], len(path), parent, len(nodes[path]), children, leaves, saved, ends

    return sorted((row(path) for path in nodes), key=repr)


def _found(spark, chats, everyone=()):
    turns = spark.createDataFrame(chats, SCHEMA).selectExpr("*", "1 as ids", "2 as shard", "true as guest")
    listed = spark.createDataFrame([(c,) for c in everyone], "conv_id bigint") if everyone else None
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(turns.repartition(4), listed).collect()), key=repr)


@pytest.mark.parametrize("width", [64, 2])
def test_trie_equals_all_beginnings(spark, monkeypatch, width):
    monkeypatch.setattr(prefix_trie, "WIDTH", width)
    dice = random.Random(5)
    chats = [
        (conv, turn, dice.choice(["user", None]), dice.choice(["a b", "c.", None]))
        for conv in range(120)
        for turn in range(dice.choice([1, 2, 3, 7]))
    ]
    chats += [(conv, turn, "user", f"copied {turn} times") for conv in range(200, 260) for turn in range(5)]
    chats += [(300, turn, "user", f"turn {turn}") for turn in range(40)] + [(301, None, "user", "a b"), (None, 0, "user", "a b")]
    everyone = [400, 5, 401]
    assert _found(spark, chats, everyone) == _trie(chats, everyone)


def test_tries_of_little(spark):
    assert _found(spark, []) == []
    assert _found(spark, [], [7, 3]) == [(3, 0, None, 2, 0, 1, 0, [3, 7])]
    assert _found(spark, CHATS[:2]) == _trie(CHATS[:2])
