"""Repairing the structure of chat conversations with the cheapest edits.

A well-formed conversation is empty, or starts with an optional system turn and then
alternates between user and assistant, the assistant speaking last.  Each turn is kept,
given another role or deleted, and empty turns may be inserted; the cheapest sequence of
edits wins, and among equally cheap ones the first in ASCII order of their initials.

Conversations stream through a Viterbi search in the order of their turns.  It keeps the
best sequence of edits for each of the four states that a conversation can be in.  These
survivors form a tree of backpointers, whose nodes count the paths that go on from them.
As soon as all survivors share an ancestor, the edits up to it are final and leave the
tree, so memory holds the undecided turns only, not the conversation.

Ties need a comparison of whole undecided sequences.  They are never rebuilt for that:
survivors are kept in the order of their sequences, and one more turn extends that order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Where a turn of a free choice of role leads to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Insertions that complete a conversation from each state.
MISSING = (0, 2, 1, 0)


@dataclass(frozen=True)
class EditCosts:
    """What edits cost; an undeleted turn that breaks off costs ``truncated`` on top."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(maxsize=1024)
def _moves(initial: str, fault: str | None, costs: EditCosts) -> list[list[tuple[int, int, str]]]:
    """Per state, the (next state, cost, edits) by which a turn can be passed."""
    moves = []
    kept_cost = costs.truncated if fault == "truncated" else 0
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        for inserted in range(3):
            before = inserted * costs.insert
            options = [(state, costs.delete, DELETE)]
            if fault not in ("blank", "duplicate"):
                options.append((NEXT[state], costs.rerole + kept_cost, REROLE))
                if (state, initial) in KEPT:
                    options.append((KEPT[state, initial], kept_cost, KEEP))
            for target, cost, edit in options:
                option = before + cost, INSERT * inserted + edit
                best[target] = min(best.get(target, option), option)
            state = NEXT[state]
        moves.append([(target, *option) for target, option in best.items()])
    return moves


class _Node:
    """The edits at one turn, after those of ``parent``."""

    __slots__ = ("children", "edits", "parent", "turn")

    def __init__(self, parent: _Node | None, edits: str, turn: tuple | None):
        self.parent, self.edits, self.turn = parent, edits, turn
        self.children: list[_Node] = []
        if parent is not None:
            parent.children.append(self)


class Repair:
    """The search over one conversation; yields (turn, edits) pairs once they are final."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.root = _Node(None, "", None)
        # (state, cost, last node), in the order of the survivors' edits.
        self.survivors = [(START, 0, self.root)]
        # From any state, this much buys the future of any other state.  A survivor that
        # costs more than that above the cheapest can't win or tie any longer.
        self.reach = 2 * costs.insert + costs.delete

    def add(self, turn: tuple, initial: str, fault: str | None) -> Iterator[tuple[tuple, str]]:
        """Pass one turn; yields what has become final."""
        best: dict[int, tuple[int, int, str]] = {}
        moves = _moves(initial, fault, self.costs)
        for place, (state, spent, _) in enumerate(self.survivors):
            for target, cost, edits in moves[state]:
                option = spent + cost, place, edits
                if target not in best or option < best[target]:
                    best[target] = option
        limit = min(best.values())[0] + self.reach
        earlier = self.survivors
        self.survivors = [(state, cost, _Node(earlier[place][2], edits, turn))
                          for place, edits, cost, state in sorted((p, e, c, s) for s, (c, p, e) in best.items())
                          if cost <= limit]
        for _, _, node in earlier:
            while not node.children and node.parent is not None:
                node.parent.children.remove(node)
                node = node.parent
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root.turn, self.root.edits

    def finish(self) -> Iterator[tuple[tuple | None, str]]:
        """What is left once the last turn has passed."""
        _, place, added = min((cost + MISSING[state] * self.costs.insert, place, MISSING[state])
                              for place, (state, cost, _) in enumerate(self.survivors))
        path, node = [], self.survivors[place][2]
        while node is not self.root:
            path.append((node.turn, node.edits))
            node = node.parent
        yield from reversed(path)
        if added:
            yield None, INSERT * added


class _Writer:
    """Turns final edits of one conversation into rows: turn, old role, fault, edit, role, text, cost."""

    def __init__(self, costs: EditCosts):
        self.costs, self.state = costs, START

    def rows(self, turn: tuple | None, edits: str) -> Iterator[tuple]:
        costs = self.costs
        for edit in edits:
            if edit == INSERT:
                self.state = NEXT[self.state]
                yield None, None, None, edit, ROLE[self.state], "", costs.insert
                continue
            number, role, text, fault = turn
            if edit == DELETE:
                yield number, role, fault, edit, None, None, costs.delete
                continue
            cost, new_role = costs.truncated if fault == "truncated" else 0, role
            if edit == REROLE:
                self.state = NEXT[self.state]
                cost, new_role = cost + costs.rerole, ROLE[self.state]
            else:
                self.state = KEPT[self.state, role[:1]]
            yield number, role, fault, edit, new_role, text, cost


def turn_fault(text: Column, copy: Column) -> Column:
    """First fault of a turn: blank, duplicate (not the first ``copy``) or truncated, else null."""
    said = F.rtrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return (F.when(said == "", "blank").when(copy > 1, "duplicate")
            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation well-formed, one row per edit.

    Columns: the conversation's id and ``turn``, ``old_role``, ``fault``, ``edit`` (K
    keep, R change the role, D delete, I insert an empty turn), the repaired ``role`` and
    ``text`` (null where deleted) and ``cost``.  The rows of a conversation lie in one
    partition, in order.

    Turns are taken by number, nulls first, then by role and text.  A turn's first fault
    counts: ``blank`` (null text or nothing but white space), ``duplicate`` (role and text
    stood earlier in the conversation), ``truncated`` (doesn't end in ``.``, ``!`` or
    ``?``).  Blank and duplicate turns must go.  Roles count by their first letter; a null
    role fits nowhere.  Rows with a null id form one conversation.  Other columns are left out.

    One shuffle, by conversation.  A conversation passes through one task as a sorted
    stream, however long it is.  Repeated turns are found by sorting, which spills.
    """
    turns = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                         F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    copies = Window.partitionBy("id", "role", "text").orderBy("turn")
    ordered = (turns.repartition("id").withColumn("copy", F.row_number().over(copies))
               .withColumn("fault", turn_fault(F.col("text"), F.col("copy"))).drop("copy")
               .sortWithinPartitions("id", "turn", "role", "text"))
    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("id", "turn"))
    names = [id_col, "turn", "old_role", "fault", "edit", "role", "text", "cost"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = writer = types = None
        current: object = None
        done: list[tuple] = []
        for batch in batches:
            types = [batch.schema.field(0).type, batch.schema.field(1).type, *[pa.string()] * 5, pa.int64()]
            for key, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if search is None or key != current:
                    if search is not None:
                        done += [(current, *row) for final in search.finish() for row in writer.rows(*final)]
                    search, writer, current = Repair(costs), _Writer(costs), key
                for final in search.add(tuple(turn), (turn[1] or "")[:1], turn[3]):
                    done += [(key, *row) for row in writer.rows(*final)]
            yield _batch(done, types, names)
            done = []
        if search is not None:
            done += [(current, *row) for final in search.finish() for row in writer.rows(*final)]
            yield _batch(done, types, names)

    return ordered.mapInArrow(
        repaired, f"`{id_col}` {id_type}, turn {turn_type}, old_role string, fault string, edit string, "
                  "role string, text string, cost long")


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


LEGAL_PAIRS = ("su", "ua", "au")
SUMMARY = [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
           ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]


class _Summary:
    """Running figures of one conversation."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.numbers = self.illegal = self.cost = self.lines = 0
        self.edits: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str,
            role: str | None, text: str | None, cost: int) -> None:
        self.cost += cost
        self.edits.append(edit)
        if edit != INSERT:
            initial = (old_role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in LEGAL_PAIRS
            self.before = initial
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def summarize_repairs(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                      **options) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    turns' first faults, ``illegal`` the neighbours whose roles can't follow each other.
    ``cost`` and ``audit`` (the edits' initials in order) describe the repair.
    ``repaired_sha256`` is that of the repaired ``role:text`` lines.  Turn numbers must be
    integers here.

    Conversations that are only in ``conversations`` have no turns: zeros, an empty audit
    and the hash of nothing.  ``options`` are those of :func:`repair_conversations`.
    """
    repaired = repair_conversations(turns, id_col=id_col, **options)
    id_type = repaired.schema[id_col].dataType.simpleString()
    names = [id_col, *(name for name, _ in SUMMARY)]

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = types = None
        current: object = None
        for batch in batches:
            types = [batch.schema.field(0).type, *(kind for _, kind in SUMMARY)]
            done = []
            for key, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or key != current:
                    if summary is not None:
                        done.append((current, *summary.row()))
                    summary, current = _Summary(), key
                summary.add(*edit)
            yield _batch(done, types, names)
        if summary is not None:
            yield _batch([(current, *summary.row())], types, names)

    found = repaired.mapInArrow(
        summaries, f"`{id_col}` {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                   "cost long, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(F.col(id_col).alias("_id")).distinct()
    empty = {name: F.lit("") if name == "audit" else F.sha2(F.lit(b""), 256) if name == "repaired_sha256" else F.lit(0)
             for name, _ in SUMMARY}
    return (ids.join(found, F.col("_id").eqNullSafe(F.col(id_col)), "left")
            .select(F.col("_id").alias(id_col), *(F.coalesce(name, value).alias(name) for name, value in empty.items())))
