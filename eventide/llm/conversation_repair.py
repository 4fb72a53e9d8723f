"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation has an optional system turn, then user and assistant in
turn, or nothing at all.  Repairing one means choosing an edit for every row:
keep it, delete it, give it another role, or insert an empty turn before it.
The edits form a lattice of nodes (rows used, role written last), and the
cheapest repair is a shortest path through it.  Two searches meet in the
middle: one runs forward from the start, one backward from the ends.  They go
on until no crossing can cost as little as the best one, so that every equally
cheap repair is seen and the alphabetically least list of edits wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# What may follow: the state after a role's initial is that initial, "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
# Rows searched at once.  Longer conversations are searched block by block, for
# each role a block may start and end with, so memory grows with their length only.
BLOCK = 256


class Turn(NamedTuple):
    """What a repair must know of a row."""

    initial: str
    fault: str | None

    @property
    def extra(self) -> int:
        return TRUNCATED_COST if self.fault == "truncated" else 0


def judge(rows: Sequence[tuple[str, str]]) -> list[Turn]:
    """Each (role, text) with the first fault it has: blank, duplicate or truncated."""
    seen, turns = set(), []
    for role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        turns.append(Turn(role[:1], fault))
    return turns


def _steps(turn: Turn, state: str) -> Iterator[tuple[str, int, str]]:
    """Edits that use up a row after ``state``: edit, cost, next state."""
    yield DELETE, DELETE_COST, state
    if turn.fault in ("blank", "duplicate"):
        return
    for role in FOLLOWS[state]:
        if role == turn.initial:
            yield KEEP, turn.extra, role
        if role in ROLES:
            yield REROLE, REROLE_COST + turn.extra, role


def _inserts(state: str) -> Iterator[tuple[str, int, str]]:
    for role in FOLLOWS[state]:
        if role in ROLES:
            yield INSERT, INSERT_COST, role


def cheapest(turns: Sequence[Turn], first: str, ends: Sequence[str]) -> tuple[int, str] | None:
    """Least (cost, edits) that lead from state ``first`` through all turns to one of ``ends``."""

    def after(node):
        at, state = node
        if at < len(turns):
            for edit, cost, then in _steps(turns[at], state):
                yield edit, cost, (at + 1, then)
        for edit, cost, then in _inserts(state):
            yield edit, cost, (at, then)

    def before(node):
        at, state = node
        for earlier in FOLLOWS:
            if at:
                for edit, cost, then in _steps(turns[at - 1], earlier):
                    if then == state:
                        yield edit, cost, (at - 1, earlier)
            for edit, cost, then in _inserts(earlier):
                if then == state:
                    yield edit, cost, (at, earlier)

    # Edits without cost use up a row.  So, at equal cost, nodes come in the
    # order of their rows, and all edits leading to one are known before it.
    ahead, back = [(0, 0, "", (0, first))], [(0, -len(turns), "", (len(turns), end)) for end in ends]
    begun, ended = {}, {}
    best = None
    while ahead and back and (best is None or ahead[0][0] + back[0][0] <= best[0]):
        forward = ahead[0][0] <= back[0][0]
        cost, _, edits, node = heappop(ahead if forward else back)
        done, others = (begun, ended) if forward else (ended, begun)
        if node in done:
            continue
        done[node] = cost, edits
        met = [(cost, edits, node)] if node in others else []
        for edit, more, near in (after if forward else before)(node):
            path = edits + edit if forward else edit + edits
            if near in others:
                met.append((cost + more, path, near))
            if near not in done:
                heappush(ahead if forward else back, (cost + more, near[0] if forward else -near[0], path, near))
        for reached, path, at in met:
            rest, other = others[at]
            crossing = reached + rest, path + other if forward else other + path
            best = crossing if best is None else min(best, crossing)
    return best


def repair(turns: Sequence[Turn]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order) of the cheapest repair; of equal ones the alphabetically least."""
    reached = {"": (0, "")}
    for at in range(0, max(len(turns), 1), BLOCK):
        last = at + BLOCK >= len(turns)
        found = {}
        for state, (cost, edits) in reached.items():
            for ends in [COMPLETE] if last else [(s,) for s in FOLLOWS]:
                way = cheapest(turns[at : at + BLOCK], state, ends)
                if way:
                    total = cost + way[0], edits + way[1]
                    found[ends[0]] = min(found.get(ends[0], total), total)
        reached = found
    return reached[COMPLETE[0]]


def apply_edits(rows: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) rows."""
    left, state, repaired = iter(rows), "", []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[next(r for r in FOLLOWS[state] if r in ROLES)]
        state = role[:1]
        repaired.append((role, text))
    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty.  Rows are taken by turn, null first, and rows of the same turn by
    role and text.  ``gaps`` is the number of turns missing between the first
    and the last; blank, duplicate and truncated count rows by their first
    fault; ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has one letter per edit and ``repaired`` the resulting rows (role,
    text).  Rows without a conv_id are one conversation.  A conversation is
    one task's work, whatever its length.
    """
    row = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    grouped = turns.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("bigint").alias("gaps"), F.sort_array(F.collect_list(row)).alias("rows")
    )
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: [] for name in (*counts, "audit", "repaired")}
            for listed in batch["rows"].to_pylist():
                rows = [(r["role"], r["text"]) for r in listed]
                judged = judge(rows)
                for fault in counts[:3]:
                    columns[fault].append(sum(t.fault == fault for t in judged))
                pairs = [a.initial + b.initial for a, b in zip(judged, judged[1:])]
                columns["illegal"].append(sum(p not in ("su", "ua", "au") for p in pairs))
                cost, edits = repair(judged)
                columns["cost"].append(cost)
                columns["audit"].append(edits)
                columns["repaired"].append([{"role": r, "text": t} for r, t in apply_edits(rows, edits)])
            made = [pa.array(columns[c], pa.int64()) for c in counts]
            made += [pa.array(columns["audit"], pa.string()), pa.array(columns["repaired"], repaired)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["gaps"], *made], ["conv_id", "gaps", *columns])

    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in counts)
    return grouped.mapInArrow(
        work, f"conv_id {kind}, gaps bigint, {numbers}, audit string, repaired array<struct<role:string,text:string>>"
    )
