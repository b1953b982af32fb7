"""Repair conversations whose turns are damaged, with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in
alternation. Blank turns and turns that repeat an earlier one must be deleted. A Viterbi search
follows the cheapest way to end in each role. Its ways are the tips of a tree of backpointers; a
step is given out as soon as all tips descend from it, so a task holds only the turns whose edits
are still open. Of ways with equal costs the one whose edits, written as initials, come first in
ASCII order wins. A way's rank among the others stands for its whole open part in that comparison.

Turns are taken by number, nulls first, then by role and text. Null roles and texts are empty.
Turns without a conversation id form one conversation. An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staffline.llm.batches import map_batches

WHITE = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}         # keep, change the role, delete, insert
TRUNCATED = 3                                    # for leaving a turn that ends within a sentence
# The initials of the roles that may follow each, from the start of a conversation on.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# From any state, one insertion and one deletion at most replace what another state could do next.
MARGIN = COSTS["I"] + COSTS["D"]


def fault_of(text: str, repeated: bool) -> str | None:
    shown = text.strip(WHITE)
    if not shown:
        return "blank"
    if repeated:
        return "duplicate"
    return None if shown[-1] in ".!?" else "truncated"


def insertions(state: str) -> list[tuple[str, str]]:
    """What may be inserted after ``state``, as role initials, and the state it leads to."""
    one = NEXT[state][-1]
    return [("", state), (one, one), (one + NEXT[one], NEXT[one])]


@lru_cache(1024)
def moves(initial: str, fault: str | None) -> list[tuple]:
    """The best edits over a turn from each state to each: cost, edits, from, to, inserted roles."""
    best: dict[tuple, tuple] = {}
    for state in NEXT:
        for added, here in insertions(state):
            options = [("D", here, 0)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                options += [("R", new, extra) for new in NEXT[here] if new in ROLES]
                if initial and initial in NEXT[here]:
                    options.append(("K", initial, extra))
            for edit, to, extra in options:
                move = (COSTS["I"] * len(added) + COSTS[edit] + extra, "I" * len(added) + edit,
                        state, to, added)
                best[state, to] = min(best.get((state, to), move), move)
    return list(best.values())


class Step:
    """Edits up to and including one turn, in a tree; ``followers`` are the steps that build on it."""

    __slots__ = ("parent", "followers", "edits")

    def __init__(self, parent: Step | None, edits: tuple):
        self.parent, self.edits, self.followers = parent, edits, []
        if parent:
            parent.followers.append(self)


class Repair:
    """The search over one conversation."""

    def __init__(self):
        self.root = Step(None, ())
        self.tips = {"": (0, 0, self.root)}     # cost, rank by edits, last step; for each state

    def add(self, initial: str, fault: str | None, turn: tuple) -> list[tuple]:
        """Take the next turn; return the edits that are now certain."""
        ways: dict[str, tuple] = {}
        for cost, edits, state, to, added in moves(initial, fault):
            if state in self.tips:
                total, rank, _ = self.tips[state]
                way = (total + cost, rank, edits, state, added)
                ways[to] = min(ways.get(to, way), way)
        limit = min(way[0] for way in ways.values()) + MARGIN
        # No way's edits begin another's, so the ranks of the ways they extend order them.
        order = sorted((to for to in ways if ways[to][0] <= limit), key=lambda to: ways[to][1:3])
        before, self.tips = self.tips, {}
        for rank, to in enumerate(order):
            total, _, edits, state, added = ways[to]
            self.tips[to] = (total, rank, Step(before[state][2], (edits, added, to, turn)))
        return self.certain(before)

    def finish(self) -> tuple[list[tuple], str]:
        """The remaining edits, and the roles to insert at the end."""
        _, _, _, state, added = min(
            (cost + COSTS["I"] * len(added), rank, "I" * len(added), state, added)
            for state, (cost, rank, _) in self.tips.items()
            for added, here in insertions(state) if here in COMPLETE)
        before, self.tips = self.tips, {state: self.tips[state]}
        return self.certain({s: tip for s, tip in before.items() if s != state}), added

    def certain(self, dropped: dict[str, tuple]) -> list[tuple]:
        """Cut off ways that nothing builds on, then pass on what all others share."""
        for _, _, step in dropped.values():
            while not step.followers and step.parent:
                step.parent.followers.remove(step)
                step = step.parent
        found = []
        while len(self.root.followers) == 1:
            self.root = self.root.followers[0]
            self.root.parent = None
            found.append(self.root.edits)
        return found


def written(found: list[tuple], trailing: str = "") -> list[tuple]:
    """Edits as rows: edit, cost, turn, role before, role, text, fault."""
    out = []
    for edits, added, to, (turn, role, text, fault) in found:
        out += [("I", COSTS["I"], None, None, ROLES[r], "", None) for r in added]
        edit = edits[-1]
        cost = COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        out.append((edit, cost, turn, role, ROLES[to] if edit == "R" else role, text, fault))
    return out + [("I", COSTS["I"], None, None, ROLES[r], "", None) for r in trailing]


def repair(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The edits of every conversation in order.

    ``id_col``, ``edit`` (K keep, R change the role, D delete, I insert), ``cost``, ``turn``,
    ``old_role``, ``role``, ``text`` and ``fault`` (blank, duplicate, truncated or null). The
    repaired conversation is all rows but the deleted ones. Repeated turns are found by a window over
    equal turns, so no task remembers a conversation.
    """

    def rows(batches):
        current, search = None, None
        for batch in batches:
            out: list[tuple] = []
            for conv, turn, role, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if search is None or conv != current:
                    if search:
                        out += [(current, *edit) for edit in written(*search.finish())]
                    current, search = conv, Repair()
                fault = fault_of(text, copy > 1)
                out += [(conv, *edit) for edit in
                        written(search.add(role[:1], fault, (turn, role, text, fault)))]
            if out:
                yield [list(c) for c in zip(*out)]
        if search:
            last = [(current, *edit) for edit in written(*search.finish())]
            if last:
                yield [list(c) for c in zip(*last)]

    held = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    copies = Window.partitionBy("id", "role", "text").orderBy("turn")
    ordered = (held.withColumn("copy", F.row_number().over(copies)).repartition("id")
               .sortWithinPartitions("id", "turn", "role", "text", "copy"))
    text_fields = [StructField(c, StringType()) for c in ("old_role", "role", "text", "fault")]
    schema = StructType([StructField(id_col, turns.schema[id_col].dataType),
                         StructField("edit", StringType()), StructField("cost", LongType()),
                         StructField("turn", LongType()), *text_fields])
    return map_batches(ordered, schema, rows)


class Summary:
    """What the edits of one conversation come to."""

    def __init__(self, conv):
        self.conv, self.audit, self.text = conv, [], hashlib.sha256()
        self.turns = self.cost = self.illegal = 0
        self.first = self.last = self.role = None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.empty = True

    def add(self, edit: str, cost: int, turn: int | None, old_role: str, role: str, text: str,
            fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            line = f"{'' if self.empty else chr(10)}{role}:{text}"
            self.text.update(line.encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.text.hexdigest())


def summaries(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation, from the output of ``repair`` as it comes.

    ``gaps`` in the turn numbers, the turns with each fault, ``illegal`` neighbours before the repair,
    its ``cost``, the initials of its edits as ``audit`` and a digest of the repaired text.
    """

    def rows(batches):
        open_one: Summary | None = None
        for batch in batches:
            done = []
            for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if open_one is None or conv != open_one.conv:
                    done += [open_one.row()] if open_one else []
                    open_one = Summary(conv)
                open_one.add(*edit)
            if done:
                yield [list(c) for c in zip(*done)]
        if open_one:
            yield [[x] for x in open_one.row()]

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([StructField(id_col, edits.schema[id_col].dataType),
                         *[StructField(c, LongType()) for c in numbers],
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    return map_batches(edits, schema, rows)
