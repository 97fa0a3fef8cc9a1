"""Repair damaged conversations with the fewest, cheapest edits.

A repaired conversation alternates user and assistant, ends with the
assistant and may start with a system turn. Rows are read once, in order. For
each role that the repaired turns so far can end with, the cheapest way to get
there survives; the ways form a tree of back pointers. A branch without
survivors is released, and edits that all survivors share are final and leave
the task at once. So a task holds only the rows since the last point on which
all survivors agree, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs if it isn't deleted.
TRUNCATED = 5
ROLE = {"u": "user", "a": "assistant"}
#: The role that has to follow each state: nothing yet, or the last turn's initial.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: From state (row), any ending of state (column) can be had for at most this much more.
DETOUR = {
    "": {"": 0, "s": 0, "a": 0, "u": 5},
    "s": {"": 10, "s": 0, "a": 10, "u": 5},
    "a": {"": 2, "s": 0, "a": 0, "u": 5},
    "u": {"": 7, "s": 5, "a": 5, "u": 0},
}
EDITS = "at long, turn long, role string, fault string, edit string, cost long, new_role string, new_text string"
ROWS = 4096
CHARACTERS = 1 << 24


class Turn(NamedTuple):
    """A row, and what is wrong with it: blank, duplicate, truncated or nothing."""

    turn: int | None
    role: str
    text: str
    fault: str | None


def steps(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """(state before, state after, cost, edits) of all useful ways to take one row.

    A turn is inserted only before a row that stays: before a deleted row it
    sorts after the same edits the other way round. Two in a row never pay.
    """
    ways = [(state, state, COST[DELETE], DELETE) for state in NEXT]
    if fault in ("blank", "duplicate"):
        return ways
    for state in NEXT:
        for inserted, last in (("", state), (INSERT, NEXT[state])):
            spent = COST[INSERT] * len(inserted) + (TRUNCATED if fault else 0)
            if initial == NEXT[last] or (initial, last) == ("s", ""):
                ways.append((state, initial, spent, inserted + KEEP))
            if initial != NEXT[last]:
                ways.append((state, NEXT[last], spent + COST[REROLE], inserted + REROLE))
    return ways


#: The ways for every initial (any other is "") and fault.
STEPS = {(i, f): steps(i, f) for i in ("s", "u", "a", "") for f in ("blank", "duplicate", "truncated", None)}


class Node:
    """The edits of one row on some way; `heirs` are the nodes that still refer to it."""

    __slots__ = ("edits", "heirs", "parent", "row")

    def __init__(self, parent: Node | None, edits: str, row: Turn | None) -> None:
        self.parent, self.edits, self.row, self.heirs = parent, edits, row, []
        if parent is not None:
            parent.heirs.append(self)


class Repair:
    """One conversation's survivors: for each state a cost, a rank and the last node.

    Among ways of equal cost, the one whose edits sort first wins. Every way
    ends with the edit of the same row, so none is the beginning of another,
    and the survivors' order decides all later ties between their whole
    unresolved edits.
    """

    def __init__(self) -> None:
        self.root = Node(None, "", None)
        self.survivors = {"": (0, 0, self.root)}

    def take(self, row: Turn) -> Iterator[tuple[str, Turn | None]]:
        """Go on by one row; returns the edits that are now final."""
        best: dict[str, tuple] = {}
        for before, after, cost, edits in STEPS[row.role[:1] if row.role[:1] in NEXT else "", row.fault]:
            if before in self.survivors:
                spent, rank, _ = self.survivors[before]
                way = (spent + cost, rank, edits, before)
                if after not in best or way < best[after]:
                    best[after] = way
        alive = [s for s in best if all(best[o][0] + DETOUR[o][s] >= best[s][0] for o in best)]
        alive.sort(key=lambda s: best[s][1:3])
        old = self.survivors
        self.survivors = {s: (best[s][0], rank, Node(old[best[s][3]][2], best[s][2], row)) for rank, s in enumerate(alive)}
        self.release(node for _, _, node in old.values())
        return self.final()

    def release(self, nodes) -> None:
        """Free nodes that nothing refers to any more, and what only they referred to."""
        for node in nodes:
            while not node.heirs and node.parent is not None:
                node.parent.heirs.remove(node)
                node = node.parent

    def final(self) -> Iterator[tuple[str, Turn | None]]:
        """The edits that all survivors share."""
        while len(self.root.heirs) == 1:
            self.root = self.root.heirs[0]
            self.root.parent = None
            for edit in self.root.edits:
                yield edit, None if edit == INSERT else self.root.row

    def end(self) -> Iterator[tuple[str, Turn | None]]:
        """Choose the cheapest survivor that can end here; returns the remaining edits."""
        last = {"": "", "a": "", "u": INSERT}
        cost = {s: self.survivors[s][0] + COST[INSERT] * len(last[s]) for s in self.survivors if s in last}
        chosen = min(cost, key=lambda s: (cost[s], self.survivors[s][1]))
        self.release(node for s, (_, _, node) in self.survivors.items() if s != chosen)
        yield from self.final()
        for edit in last[chosen]:
            yield edit, None


def _faulty(text: str, repeated: bool) -> str | None:
    text = text.rstrip(SPACES)
    return "blank" if not text else "duplicate" if repeated else None if text[-1] in ".!?" else "truncated"


def _described(edits: Iterator, at: int, state: str) -> Iterator[tuple]:
    """Rows of the result for edits that follow `at` others and a repaired turn of initial `state`."""
    for edit, row in edits:
        role, text = (row.role, row.text) if row else (None, "")
        if edit == DELETE:
            new_role = text = None
        else:
            new_role = role if edit == KEEP else ROLE[NEXT[state]]
            state = new_role[:1]
        cost = COST[edit] + (TRUNCATED if row and row.fault == "truncated" and edit != DELETE else 0)
        yield at, row and row.turn, role, row and row.fault, edit, cost, new_role, text
        at += 1


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations of a partition, whose rows come in order."""
    rows, held, repair, conv_id, at, state = [], 0, None, None, 0, ""

    def add(edits: Iterator) -> None:
        nonlocal at, state, held
        for row in _described(edits, at, state):
            rows.append((conv_id, *row))
            at, state, held = at + 1, (row[6] or state)[:1], held + len(row[7] or "")

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    for part in batches:
        for conv, turn, role, text, repeated in zip(*(c.to_pylist() for c in part.columns), strict=True):
            if repair is None or conv != conv_id:
                if repair:
                    add(repair.end())
                repair, conv_id, at, state = Repair(), conv, 0, ""
            add(repair.take(Turn(turn, role, text, _faulty(text, repeated))))
            if len(rows) >= ROWS or held >= CHARACTERS:
                yield batch()
                rows, held = [], 0
    if repair:
        add(repair.end())
    if rows:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a legal order of roles.

    `turns` holds conv_id, turn, role and text; other columns are ignored. A
    conversation's rows are taken by turn, nulls first, then role and text.
    Null text is empty; a null role is no known role, nor is any role but
    those that start with s, u or a. Rows without conv_id form a conversation.
    A row's fault is blank (nothing but white space), duplicate (role and text
    came earlier) or truncated (no `.`, `!` or `?` at its end).

    Returns a row for each edit, in order: conv_id, at (from 0), turn, role and
    fault of the row, edit (K keeps a row, R gives it another role, D deletes
    it, I inserts an empty turn), cost, and new_role and new_text, null where
    deleted. An empty table gives no rows. Of equally cheap repairs, the one
    whose edits sort first is taken.

    All rows of a conversation pass through one task, as a stream.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated"))
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {EDITS}"
    arrow = _arrow_schema(rows.schema["conv_id"].dataType, EDITS)
    return rows.mapInArrow(lambda batches: _repaired(batches, arrow), schema)


def _arrow_schema(conv_id, columns: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([("conv_id", to_arrow_type(conv_id)), *((n, kinds[k]) for n, k in (c.split() for c in columns.split(", ")))])


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Summary:
    """Running counts and digest of one conversation."""

    def __init__(self) -> None:
        self.turns, self.first, self.last = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.audit = 0, 0, []
        self.initial, self.digest, self.started = None, hashlib.sha256(), False

    def add(self, turn, role, fault, edit, cost, new_role, new_text) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if edit != DELETE:
            self.digest.update(("\n" if self.started else "").encode() + f"{new_role}:{new_text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation that `repair_conversations` returned edits for.

    `edits` has to be its result as it came, since the rows are taken in their
    order. Returns conv_id, gaps (turn numbers missing between the first and
    the last), how many rows were blank, duplicate and truncated, illegal
    (neighbours before the repair whose roles can't follow each other), cost,
    audit (all edits' letters) and repaired_sha256 (of the repaired turns as
    lines of role:text).
    """
    schema = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {SUMMARY}"
    arrow = _arrow_schema(edits.schema["conv_id"].dataType, SUMMARY)

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, conv_id = None, None
        for part in batches:
            done = []
            for conv, at, *edit in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if at == 0:
                    if summary:
                        done.append((conv_id, *summary.row()))
                    summary, conv_id = Summary(), conv
                summary.add(*edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), arrow, strict=True)], schema=arrow)
        if summary:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((conv_id, *summary.row()), arrow, strict=True)], schema=arrow)

    return edits.mapInArrow(summarized, schema)
