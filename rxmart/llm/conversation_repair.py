"""Repair the order of roles in conversations with the cheapest edits.

A good conversation has an optional system row and then one or more pairs of a
user and an assistant row, or no rows at all. Rows can be kept, deleted or given
another role, and empty user and assistant rows can be inserted anywhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# What an undeleted row that stops in mid-sentence adds to the cost.
TRUNCATED_COST = 1

# Places in a good conversation: at its start, after the system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
AFTER_ROLE = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The place that an inserted row or a new role leads to, and that row's role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_AT = {USER: "user", ASSISTANT: "assistant"}

# One letter describes a row: its role's initial (s, u, a, or o for others), in
# upper case if its text is truncated, or x if it must be deleted.
FAULTY = "x"
WHITE_SPACE = " \t\n\v\f\r"


def _row_edits(row: str) -> list[tuple[str, int, int, int]]:
    """(edit, cost, place before, place after) of everything that can be done with a row."""
    edits = [(DELETE, COST[DELETE], place, place) for place in NEXT]
    if row != FAULTY:
        extra = TRUNCATED_COST if row.isupper() else 0
        edits += [(REROLE, COST[REROLE] + extra, place, after) for place, after in NEXT.items()]
        edits += [(KEEP, COST[KEEP] + extra, place, after) for (place, role), after in AFTER_ROLE.items() if role == row.lower()]
    return edits


ROW_EDITS = {row: _row_edits(row) for row in "suaoSUAO" + FAULTY}
Node = tuple[int, int]  # (rows done, place)
Edge = tuple[str, int, Node]


def _forward(rows: str) -> Callable[[Node], Iterator[Edge]]:
    def edges(node: Node) -> Iterator[Edge]:
        done, place = node
        yield INSERT, COST[INSERT], (done, NEXT[place])
        if done < len(rows):
            for edit, cost, before, after in ROW_EDITS[rows[done]]:
                if before == place:
                    yield edit, cost, (done + 1, after)
    return edges


def _backward(rows: str) -> Callable[[Node], Iterator[Edge]]:
    def edges(node: Node) -> Iterator[Edge]:
        done, place = node
        for before, after in NEXT.items():
            if after == place:
                yield INSERT, COST[INSERT], (done, before)
        if done:
            for edit, cost, before, after in ROW_EDITS[rows[done - 1]]:
                if after == place:
                    yield edit, cost, (done - 1, before)
    return edges


class _Search:
    """Dijkstra's search from some nodes; ``cost`` holds the cheapest cost known and ``settled`` the final ones."""

    def __init__(self, starts: list[Node], edges: Callable[[Node], Iterator[Edge]]):
        self.edges, self.cost, self.settled = edges, dict.fromkeys(starts, 0), set()
        self.heap = [(0, node) for node in starts]

    def next_cost(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> Node:
        cost, node = heapq.heappop(self.heap)
        self.settled.add(node)
        for _, step, other in self.edges(node):
            if cost + step < self.cost.get(other, float("inf")):
                self.cost[other] = cost + step
                heapq.heappush(self.heap, (cost + step, other))
        return node


@lru_cache(maxsize=1 << 16)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of repairing rows, and the edits' initials in order (of equally cheap ones the least in ASCII).

    Two searches run towards each other. The cheapest path is known once the next
    costs of both add up to more than it; by then every node at which an equally
    cheap path crosses over is settled on both sides. The edits are then read off
    along such paths only, always taking the least initial, which no two edits at a node share.
    """
    ahead = _Search([(0, START)], _forward(rows))
    back = _Search([(len(rows), place) for place in COMPLETE], _backward(rows))
    best = float("inf")
    while ahead.next_cost() + back.next_cost() <= best:
        one, other = (ahead, back) if ahead.next_cost() <= back.next_cost() else (back, ahead)
        node = one.settle()
        if node in other.cost:
            best = min(best, one.cost[node] + other.cost[node])

    # Nodes on cheapest paths whose way to the end leads through a crossing.
    leads = {n for n in ahead.settled if n in back.cost and ahead.cost[n] + back.cost[n] == best}
    todo = list(leads)
    while todo:
        node = todo.pop()
        for _, step, before in _backward(rows)(node):
            if before in ahead.settled and before not in leads and ahead.cost[before] + step == ahead.cost[node]:
                leads.add(before)
                todo.append(before)

    audit, node, spent = [], (0, START), 0
    while node[0] < len(rows) or node[1] not in COMPLETE or spent < best:
        edit, step, node = min(
            (edit, step, after) for edit, step, after in _forward(rows)(node)
            if (after in leads and ahead.cost[after] == spent + step)
            or (after in back.settled and spent + step + back.cost[after] == best))
        audit.append(edit)
        spent += step
    return best, "".join(audit)


def _describe(rows: list[dict]) -> str:
    """One letter per row (see :data:`FAULTY`), with ``b`` for blank and ``d`` for duplicate rows."""
    seen, letters = set(), []
    for row in rows:
        visible, same = row["text"].strip(WHITE_SPACE), (row["role"], row["text"])
        letter = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "o"
        letters.append("b" if not visible else "d" if same in seen else letter if visible[-1] in ".!?" else letter.upper())
        seen.add(same)
    return "".join(letters)


def _apply(rows: list[dict], audit: str) -> list[dict]:
    """The rows after the edits."""
    left, place, out = iter(rows), START, []
    for edit in audit:
        row = {"text": ""} if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit == KEEP:
            place = AFTER_ROLE[place, row["role"][:1]]
            out.append({"role": row["role"], "text": row["text"]})
        else:
            place = NEXT[place]
            out.append({"role": ROLE_AT[place], "text": row["text"]})
    return out


RESULT = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()) | {
    "audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}


def _repaired(rows: list[dict]) -> dict:
    """Faults, edits and repaired rows of one conversation."""
    turns = {row["turn"] for row in rows} - {None}
    described = _describe(rows)
    initials = [row["role"][:1] for row in rows]
    cost, audit = cheapest_edits(described.translate({ord("b"): FAULTY, ord("d"): FAULTY}))
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "blank": described.count("b"),
        "duplicate": described.count("d"), "truncated": sum(map(str.isupper, described)),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired": _apply(rows, audit)}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Find the faults of every conversation and repair it with the cheapest edits.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows count in the order of
    ``turn`` (nulls first), then of role and text. A row is blank (only white space),
    else a duplicate (the same role and text came before), else truncated (its last
    visible character does not end a sentence), else good.

    Returns one row per ``conv_id``: ``gaps`` (turn numbers missing between the first
    and last), ``blank``, ``duplicate`` and ``truncated`` (rows), ``illegal`` (adjacent rows whose
    roles may not follow each other), ``cost`` and ``audit`` (see :func:`cheapest_edits`)
    and ``repaired`` (the roles and texts that result).

    A null role or text counts as one space. Rows with a null ``conv_id`` are one
    conversation. An empty table gives an empty result; other columns are ignored.
    A conversation is repaired as a whole and returned in one row, so it has to
    fit into a task's memory; conversations share nothing else.
    """
    plain = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    whole = plain.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text"))).alias("rows"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_repaired(conversation) for conversation in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[name] for f in found], kind) for name, kind in RESULT.items())], ["conv_id", *RESULT])

    return whole.mapInArrow(repair, f"conv_id {dict(rows.dtypes)['conv_id']}, gaps long, blank long, duplicate long, truncated long, "
                            "illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>")
