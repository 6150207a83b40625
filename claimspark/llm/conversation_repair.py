"""Cheapest repair of conversations whose turns lost their order of roles.

A well-formed conversation is empty, or an optional system turn followed by
pairs of user and assistant turns.  Each turn is kept, given another role or
deleted, and empty turns may be inserted; each edit has a cost.  The cheapest
edits are the best path through four states (nothing yet, after system, after
user, after assistant), one step per turn.

Turns stream through a task in order.  For every turn, the best path into each
state keeps a pointer to the state it came from, and every state counts the
paths that go through it.  As soon as only one state of the oldest undecided
turn is left in use, its edit is final and goes out.  So a task holds only the
turns whose edits are still open, and writes these to local disk when they
become many.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.text import Batches
from claimspark.session import tune

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

EDITED = "conv_id long, turn long, old_role string, fault string, edit string, role string, text string, cost long"
EDITED_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()),
    ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int64()),
])
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
REPORT_ARROW = pa.schema(
    [("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)
OUT_ROWS, OUT_CHARS, HELD_CHARS = 4096, 4 << 20, 32 << 20


def _insertions(state: int) -> list[tuple[str, int]]:
    """The role initials of the turns that may be inserted after ``state``, and the state they lead to."""
    ways, at, initials = [("", state)], state, ""
    for _ in range(2):
        initials += "a" if at == USER else "u"
        at = AFTER[initials[-1]]
        ways.append((initials, at))
    return ways


def _steps() -> dict[tuple[int, str, str], list[tuple[int, int, str, str]]]:
    """For a state, a turn's initial and its fault: the possible steps as ``(next state, cost, letters, roles)``.

    ``letters`` names the edits in order (Insert, Keep, Rerole, Delete) and
    ``roles`` the initials of the turns they leave.
    """
    steps: dict[tuple[int, str, str], list[tuple[int, int, str, str]]] = {}
    for state in range(4):
        for initial in "sua?":
            for fault in ("", "truncated", "blank"):
                options = [(state, DELETE, "D", "")]
                extra = TRUNCATED if fault == "truncated" else 0
                for added, at in _insertions(state) if fault != "blank" else []:
                    spent, letters = INSERT * len(added) + extra, "I" * len(added)
                    for role in NEXT[at]:
                        if role == initial:
                            options.append((AFTER[role], spent, letters + "K", added + role))
                        elif role != "s":
                            options.append((AFTER[role], spent + RELABEL, letters + "R", added + role))
                steps[state, initial, fault] = options
    return steps


STEPS = _steps()
CHOICES = sorted({(letters, roles) for options in STEPS.values() for _, _, letters, roles in options})
CODE = {choice: i for i, choice in enumerate(CHOICES)}
ENDS = {state: [(INSERT * len(added), added) for added, at in _insertions(state) if at in (EMPTY, ASSISTANT)] for state in range(4)}


class Backlog:
    """Turns in arrival order; those beyond ``HELD_CHARS`` characters wait in a local file."""

    def __init__(self):
        self.held, self.chars, self.file = deque(), 0, None

    def put(self, turn: tuple) -> None:
        if self.file is None and self.chars < HELD_CHARS:
            self.held.append(turn)
            self.chars += len(turn[3]) + 100
            return
        if self.file is None:
            self.file, self.read_at, self.waiting = tempfile.TemporaryFile(), 0, 0
        self.file.seek(0, 2)
        pickle.dump(turn, self.file)
        self.waiting += 1

    def take(self) -> tuple:
        if self.held:
            turn = self.held.popleft()
            self.chars -= len(turn[3]) + 100
            return turn
        self.file.seek(self.read_at)
        turn = pickle.load(self.file)
        self.read_at, self.waiting = self.file.tell(), self.waiting - 1
        if not self.waiting:
            self.file.close()
            self.file = None
        return turn


class Survivors:
    """The best path into each state, as a tree of pointers from every undecided turn to the one before.

    Four bytes per turn and table: ``back`` and ``choice`` say how a state was
    reached, ``uses`` how many later paths and frontier entries need it.  The
    paths themselves are never compared letter by letter: two paths that end in
    different states differ somewhere, ``rank`` keeps their order, and a step
    adds the same letters to all that follow.  So ties between whole open
    suffixes are settled by rank first and by the new letters after it.
    """

    def __init__(self):
        self.back, self.choice, self.uses, self.in_use = bytearray(), bytearray(), bytearray(), bytearray()
        self.first = 0
        self.best = {EMPTY: (0, 0)}  # state: (cost, rank)

    def add(self, initial: str, fault: str) -> None:
        best: dict[int, tuple[int, int, str, int, str]] = {}
        for state, (cost, rank) in self.best.items():
            for after, spent, letters, roles in STEPS[state, initial, fault]:
                path = (cost + spent, rank, letters, state, roles)
                if after not in best or path < best[after]:
                    best[after] = path
        self._drop_hopeless(best)
        row = len(self.in_use)
        self.in_use.append(len(best))
        for table in (self.back, self.choice, self.uses):
            table.extend(b"\0\0\0\0")
        for after, (_, _, letters, state, roles) in best.items():
            at = 4 * row + after
            self.back[at], self.choice[at], self.uses[at] = state, CODE[letters, roles], 1
            if row > self.first:
                self.uses[4 * (row - 1) + state] += 1
        if row > self.first:
            for state in self.best:
                self._release(row - 1, state)
        order = sorted(best, key=lambda s: best[s][1:3])
        self.best = {state: (best[state][0], rank) for rank, state in enumerate(order)}

    @staticmethod
    def _drop_hopeless(best: dict) -> None:
        """Forget paths that another state beats for certain, whatever turns follow.

        What can follow "nothing yet" can follow an assistant turn for at most
        one deletion more, and what can follow a system turn for nothing more.
        """
        there = min(best[s][0] + extra for s, extra in ((ASSISTANT, 0), (USER, INSERT)) if s in best) if USER in best or ASSISTANT in best else None
        if there is not None:
            for state, slack in ((EMPTY, DELETE), (SYSTEM, 0)):
                if state in best and best[state][0] > there + slack:
                    del best[state]

    def _release(self, row: int, state: int) -> None:
        while row >= self.first:
            at = 4 * row + state
            self.uses[at] -= 1
            if self.uses[at]:
                return
            self.in_use[row] -= 1
            row, state = row - 1, self.back[at]

    def decided(self) -> Iterator[tuple[str, str]]:
        """``(letters, roles)`` of the oldest turns on which all paths agree."""
        while self.first < len(self.in_use) and self.in_use[self.first] == 1:
            state = next(s for s in range(4) if self.uses[4 * self.first + s])
            yield CHOICES[self.choice[4 * self.first + state]]
            self.first += 1
        if self.first > 4096 and 2 * self.first > len(self.in_use):
            for table, width in ((self.back, 4), (self.choice, 4), (self.uses, 4), (self.in_use, 1)):
                del table[: width * self.first]
            self.first = 0

    def finish(self) -> str:
        """Settle on the cheapest path to a well-formed end; returns the roles inserted there."""
        ends = [
            (cost + spent, rank, "I" * len(added), state, added)
            for state, (cost, rank) in self.best.items() for spent, added in ENDS[state]
        ]
        *_, chosen, added = min(ends)
        for state in self.best:
            if state != chosen and len(self.in_use) > self.first:
                self._release(len(self.in_use) - 1, state)
        return added


def _applied(turn: tuple, letters: str, roles: str) -> Iterator[tuple]:
    """Rows of one turn: those inserted before it, and the turn itself."""
    conv, number, role, text, fault = turn
    for initial in roles[: letters.count("I")]:
        yield conv, None, None, None, "I", ROLES[initial], "", INSERT
    last = letters[-1]
    if last == "D":
        yield conv, number, role, fault or None, "D", None, None, DELETE
    else:
        kept = role if last == "K" else ROLES[roles[-1]]
        cost = (RELABEL if last == "R" else 0) + (TRUNCATED if fault == "truncated" else 0)
        yield conv, number, role, fault or None, last, kept, text, cost


def _edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    open_conv, paths, backlog = None, None, None
    for turn in turns:
        if paths is None or turn[0] != open_conv:
            if paths is not None:
                yield from _closed(open_conv, paths, backlog)
            open_conv, paths, backlog = turn[0], Survivors(), Backlog()
        backlog.put(turn)
        initial = turn[2][:1]
        paths.add(initial if initial in AFTER else "?", "blank" if turn[4] == "duplicate" else turn[4])
        for letters, roles in paths.decided():
            yield from _applied(backlog.take(), letters, roles)
    if paths is not None:
        yield from _closed(open_conv, paths, backlog)


def _closed(conv: int | None, paths: Survivors, backlog: Backlog) -> Iterator[tuple]:
    added = paths.finish()
    for letters, roles in paths.decided():
        yield from _applied(backlog.take(), letters, roles)
    for initial in added:
        yield conv, None, None, None, "I", ROLES[initial], "", INSERT


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    held, chars = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= OUT_ROWS or chars >= OUT_CHARS:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def _rows(batches: Batches, names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, OUT_ROWS):
            part = batch.slice(first, OUT_ROWS)
            yield from zip(*(part.column(n).to_pylist() for n in names), strict=True)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation of ``turns (conv_id, turn, role, text)`` a well-formed order.

    Returns one row per turn and per inserted turn, in order within each
    conversation: ``conv_id``, ``turn`` and ``old_role`` (null for inserted
    turns), ``fault`` (blank, duplicate, truncated or null), ``edit`` (Keep,
    Rerole, Delete, Insert by initial), ``role`` and ``text`` after the edit
    (null if deleted), and the edit's ``cost``.

    Turns are taken by number, nulls first; those of equal number by role, then
    text.  Blank turns and repetitions of an earlier turn are always deleted.
    Of equally cheap edits, the row of initials that comes first in ASCII order
    is chosen.  A null role or text counts as one space.  Rows without a
    conv_id form one conversation.  Other columns are ignored; an empty table
    gives an empty result.

    One shuffle brings a conversation's turns together; after that they only
    stream, so a conversation of any length needs bounded memory.
    """
    tune(turns.sparkSession)
    by_turn = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    words = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    marked = rows.select(
        "*",
        F.when(words == "", "blank").when(copy, "duplicate").when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated")
        .otherwise("").alias("fault"),
    ).sortWithinPartitions("conv_id", *by_turn, F.col("fault") == "duplicate")
    names = ["conv_id", "turn", "role", "text", "fault"]
    return marked.mapInArrow(lambda batches: _in_batches(_edits(_rows(batches, names)), EDITED_ARROW), EDITED)


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its edits in order."""
    open_conv, total = None, None
    for conv, turn, old_role, fault, edit, role, text, cost in edits:
        if total is None or conv != open_conv:
            if total is not None:
                yield total.row(open_conv)
            open_conv, total = conv, _Total()
        total.add(turn, old_role, fault, edit, role, text, cost)
    if total is not None:
        yield total.row(open_conv)


class _Total:
    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.cost = self.illegal = self.numbers = 0
        self.low = self.high = self.before = None
        self.audit, self.digest, self.any = bytearray(), hashlib.sha256(), False

    def add(self, turn, old_role, fault, edit, role, text, cost) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if edit != "I":
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.high:
                self.low = turn if self.low is None else self.low
                self.high, self.numbers = turn, self.numbers + 1
        if role is not None:
            self.digest.update(("\n" * self.any + role + ":" + text).encode())
            self.any = True

    def row(self, conv) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        return (conv, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and what :func:`repaired_turns` does about them.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the faulty turns, ``illegal`` the
    neighbours whose roles may not follow each other; ``audit`` is the row of
    edit initials, and ``repaired_sha256`` the digest of the repaired
    conversation, one ``role:text`` per line.
    """
    names = EDITED_ARROW.names
    return repaired_turns(turns).mapInArrow(lambda batches: _in_batches(_reports(_rows(batches, names)), REPORT_ARROW), REPORT)
