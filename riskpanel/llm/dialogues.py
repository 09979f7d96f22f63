"""Cheapest repair of broken conversations, turn by turn.

A good conversation is an optional system turn, then user and assistant in turns, ending
with the assistant. Turns may be kept, given another role or deleted, and empty turns may
be inserted, each at a cost. A Viterbi search keeps one cheapest way to each of four
states. Its ways form a tree of edits in which every edit counts the ways that still use
it; an edit nobody uses is freed, and as soon as all ways share their first edits, these
are final and leave the task. So memory holds the undecided end of a conversation, not the
conversation. Of equally cheap repairs the one whose edits come first in order (delete,
insert, keep, rerole) wins: the ways are kept ranked by all their edits, which settles each
tie as comparing the whole undecided ends would.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import ship_package

WHITE = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: nothing written, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# States within reach of inserted turns, by their number; more would only go in circles.
INSERTED = {EMPTY: (EMPTY, USER, ASSISTANT), SYSTEM: (SYSTEM, USER, ASSISTANT), USER: (USER, ASSISTANT), ASSISTANT: (ASSISTANT, USER)}
# Whatever a way can still become, the cheapest one can match for this much: two inserted turns and one deleted.
HOPELESS = 2 * INSERT + DELETE
HELD_ROWS = 5000
HELD_TEXT = 16 << 20


def _edits(state: int, initial: str, forced: bool, truncated: bool) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done with a turn in a state."""
    yield "D", DELETE, state
    if forced:
        return
    extra = TRUNCATED * truncated
    follows = NEXT_ROLE[state]
    yield "R", REROLE + extra, follows
    if initial == ROLES[follows][0]:
        yield "K", extra, follows
    elif initial == "s" and state == EMPTY:
        yield "K", extra, SYSTEM


@lru_cache(maxsize=100_000)
def _step(ways: tuple[tuple[int, int], ...], initial: str, forced: bool, truncated: bool) -> tuple:
    """The best way on to each state: (state, cost, index of the way it follows, edits added), best edits first.

    ``ways`` holds (state, cost above the cheapest) in the order of their edits so far. No
    way's edits begin another's, so that this order decides between different ways, and
    the added edits between equal ones.
    """
    best: dict[int, tuple] = {}
    for order, (state, cost) in enumerate(ways):
        for n, reached in enumerate(INSERTED[state]):
            for edit, price, after in _edits(reached, initial, forced, truncated):
                way = (cost + n * INSERT + price, order, "I" * n + edit)
                if after not in best or way < best[after]:
                    best[after] = way
    limit = min(way[0] for way in best.values()) + HOPELESS
    found = sorted((order, added, state, cost) for state, (cost, order, added) in best.items() if cost <= limit)
    return tuple((state, cost, order, added) for order, added, state, cost in found)


class Edit:
    """Edits at one turn, with those that follow them on ways still alive."""

    __slots__ = ("before", "after", "added", "turn")

    def __init__(self, before: "Edit | None", added: str, turn: tuple):
        self.before, self.after, self.added, self.turn = before, [], added, turn


class Repair:
    """One conversation: takes turns in order and gives out edits as soon as they are final."""

    def __init__(self):
        self.root = Edit(None, "", ())
        self.ways, self.ends = ((EMPTY, 0),), [self.root]
        self.state = EMPTY

    def add(self, turn: tuple, initial: str, forced: bool, truncated: bool) -> Iterator[tuple]:
        step = _step(self.ways, initial, forced, truncated)
        ends = []
        for _, _, order, added in step:
            ends.append(Edit(self.ends[order], added, turn))
            self.ends[order].after.append(ends[-1])
        for end in self.ends:
            while not end.after and end is not self.root:
                end.before.after.remove(end)
                end = end.before
        cheapest = min(cost for _, cost, _, _ in step)
        self.ways, self.ends = tuple((state, cost - cheapest) for state, cost, _, _ in step), ends
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            yield from self.write(self.root.added, self.root.turn)

    def close(self) -> Iterator[tuple]:
        """The remaining edits, after the last turn."""
        _, order, n = min((cost + n * INSERT, order, n) for order, (state, cost) in enumerate(self.ways)
                          for n, reached in enumerate(INSERTED[state]) if reached in (EMPTY, ASSISTANT))
        rest, end = [], self.ends[order]
        while end is not self.root:
            rest.append(end)
            end = end.before
        for edit in reversed(rest):
            yield from self.write(edit.added, edit.turn)
        yield from self.write("I" * n, ())

    def write(self, added: str, turn: tuple) -> Iterator[tuple]:
        """(edit, cost, turn, fault, old role, role, text) of each edit."""
        for edit in added:
            if edit == "I":
                self.state = NEXT_ROLE[self.state]
                yield edit, INSERT, None, None, None, ROLES[self.state], ""
                continue
            number, fault, old, text = turn
            cost = TRUNCATED * (fault == "truncated")
            if edit == "D":
                yield edit, DELETE, number, fault, old, None, None
            elif edit == "R":
                self.state = NEXT_ROLE[self.state]
                yield edit, cost + REROLE, number, fault, old, ROLES[self.state], text
            else:
                self.state = SYSTEM if old[0] == "s" else NEXT_ROLE[self.state]
                yield edit, cost, number, fault, old, old, text


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come together and in order."""
    held, n_text, position = [], 0, 0
    conversation, repair, last = None, None, None
    schema = None

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
        held.clear()
        return batch

    def rows(edits):
        nonlocal position, n_text
        for edit in edits:
            held.append((conversation, position, *edit))
            position += 1
            n_text += len(edit[-1] or "")

    for batch in batches:
        schema = schema or pa.schema([
            ("conversation", batch.schema.field(0).type), ("position", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
            ("turn", batch.schema.field(1).type), ("fault", pa.string()), ("old_role", pa.string()), ("role", pa.string()),
            ("text", pa.string())])
        for name, turn, role, text, end, again in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or name != conversation:
                if repair:
                    rows(repair.close())
                conversation, repair, last, position = name, Repair(), None, 0
            this = (turn, role, text)
            fault = "blank" if not end else "duplicate" if again or this == last else None if end in ".!?" else "truncated"
            last = this
            rows(repair.add((turn, fault, role, text), role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
            if len(held) > HELD_ROWS or n_text > HELD_TEXT:
                yield flush()
                n_text = 0
    if repair:
        rows(repair.close())
        yield flush()


def repair_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation, position, edit, cost, turn, fault, old_role, role, text): every edit of every conversation.

    Turns are taken by number, null first, and by role and text within a number. A blank
    turn, or one whose role and text came before in its conversation, must go; one that
    does not end in ``.``, ``!`` or ``?`` is truncated, which costs extra unless it goes. The
    edits are K(eep), R(erole), D(elete) and I(nsert); role and text are those after the edit,
    null for deleted turns. Roles count by their first letter; null roles and texts are
    empty, and a role other than system, user and assistant cannot stay. Rows with a null
    conversation form one. Other columns are left out.

    The rows of a conversation lie together and in order of position. One task repairs a
    conversation as a stream, since each edit depends on all before it; turns that repeat
    earlier ones are found before that, by counting over all tasks.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.md5("text"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = rows.groupBy("conversation", "role", "digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where(
        "n > 1").select(F.col("conversation").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    marked = rows.join(repeated, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")), "left")
    marked = marked.select("conversation", "turn", "role", "text", F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1).alias("end"),
                           F.coalesce(F.col("first") < place, F.lit(False)).alias("again"))
    kind, number = (marked.schema[c].dataType.simpleString() for c in ("conversation", "turn"))
    return marked.repartition("conversation").sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(
        _repair, f"conversation {kind}, position long, edit string, cost long, turn {number}, fault string, old_role string, "
                 "role string, text string")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its edits in order."""
    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current = None

    def closed() -> pa.RecordBatch:
        gaps = current["high"] - current["low"] + 1 - current["turns"] if current["turns"] else 0
        values = [gaps, *(current[n] for n in names[2:7]), "".join(current["audit"]), current["digest"].hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([current["conversation"]], kind), *(pa.array([v]) for v in values)], names=names)

    for batch in batches:
        kind = batch.schema.field(0).type
        columns = [batch.column(n).to_pylist() for n in ("conversation", "position", "edit", "cost", "turn", "fault", "old_role", "role", "text")]
        for conversation, position, edit, cost, turn, fault, old, role, text in zip(*columns):
            if position == 0:
                if current:
                    yield closed()
                current = dict.fromkeys(names[1:7], 0) | {
                    "conversation": conversation, "audit": [], "digest": hashlib.sha256(), "turns": 0, "high": None, "low": None,
                    "last": None, "written": False}
            current["audit"].append(edit)
            current["cost"] += cost
            if edit != "I":
                if fault:
                    current[fault] += 1
                if current["last"] is not None:
                    current["illegal"] += current["last"] + old[:1] not in ("su", "ua", "au")
                current["last"] = old[:1]
                if turn is not None and turn != current["high"]:
                    current["turns"] += 1
                    current["high"] = turn
                    current["low"] = turn if current["low"] is None else current["low"]
            if edit != "D":
                current["digest"].update(("\n" * current["written"] + f"{role}:{text}").encode())
                current["written"] = True
    if current:
        yield closed()


def repair_summaries(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that mend it, and a digest of the result.

    Takes the edits as ``repair_conversations`` returns them, in the same partitions and
    order. ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring turns whose roles
    may not follow each other; ``audit`` joins the edits' letters, and the digest is that of
    all lines ``role:text`` after the repair.
    """
    kind = edits.schema["conversation"].dataType.simpleString()
    return edits.mapInArrow(_summaries, f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                        "cost long, audit string, repaired_sha256 string")
