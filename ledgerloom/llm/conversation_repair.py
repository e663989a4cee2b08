"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user and
an assistant turn, told apart by the first letter of their role. Blank turns and turns said
before must go. The edits, their letters and their costs:

* ``D`` delete a turn: 3
* ``I`` insert an empty user or assistant turn: 2
* ``K`` keep a turn: 0, or 1 if its text is cut off before a final ``.``, ``!`` or ``?``
* ``R`` give a turn the role user or assistant: 2, and 1 more for a text cut off

Of the cheapest repairs, the one whose letters come first in the alphabet is taken. Turns and
inserts form a graph without cycles over what a prefix may end with (nothing, a system, user or
assistant turn). The weight of a path is one large integer: the cost stands in its high digits,
below it each letter has a digit of fixed place, and zeros fill the end, so that the smallest
integer is the cheapest repair with the first letters, and comparing integers decides everything.

The turns of a conversation pass by in order. What all open paths agree on is settled and leaves
memory, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = {"1": "D", "2": "I", "3": "K", "4": "R"}
DELETE, INSERT, KEEP, CHANGE = 1, 2, 3, 4
WHITE = " \t\n\x0b\x0c\r"
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
# What may stand before a turn of each kind.
BEFORE = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
BITS = 3  # of a letter
BLOCK = 64  # turns between two looks at what is settled
# From any open path, another is reached with one insert (2), and a system turn that comes too late is deleted (3).
HOPELESS = 5

EDITS = pa.schema([
    ("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()),
    ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()),
])
EDITS_DDL = "conv_id long, step long, edit string, cost long, turn long, old_role string, role string, text string, fault string"


def _advance(paths: dict[str, tuple[int, str]], turns: list[tuple[str, str | None]], last: bool) -> dict[str, tuple[int, str]]:
    """Lead the best path to each state, as cost and octal letters, past more turns (first letter of the role, fault)."""
    width = max(len(letters) for _, letters in paths.values()) + 3 * len(turns) + 2
    unit = 1 << BITS * width
    best = {state: (cost * unit + (int(letters or "0", 8) << BITS * (width - len(letters))), len(letters)) for state, (cost, letters) in paths.items()}

    def steps(states: tuple[str, ...], letter: int, cost: int) -> list[tuple[int, int]]:
        return [(best[s][0] + cost * unit + (letter << BITS * (width - 1 - best[s][1])), best[s][1] + 1) for s in states if s in best]

    def insert() -> None:
        for state in (USER, ASSISTANT):
            found = steps(BEFORE[state], INSERT, 2) + ([best[state]] if state in best else [])
            if found:
                best[state] = min(found)

    for initial, fault in turns:
        insert()
        after = {}
        for state in (NOTHING, SYSTEM, USER, ASSISTANT):
            found = steps((state,), DELETE, 3)
            if state and fault in (None, "truncated"):
                cut_off = int(fault is not None)
                if state == initial:
                    found += steps(BEFORE[state], KEEP, cut_off)
                elif state != SYSTEM:
                    found += steps(BEFORE[state], CHANGE, 2 + cut_off)
            if found:
                after[state] = min(found)
        best = after
    if last:
        insert()
        best = {NOTHING: min(best[s] for s in (NOTHING, ASSISTANT) if s in best)}
    return {s: (w // unit, format(w % unit, "o").zfill(width)[:n] if n else "") for s, (w, n) in best.items()}


class _Conversation:
    """Edits of one conversation, while its turns come in."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.paths = {NOTHING: (0, "")}
        self.new: list[tuple[str, str | None]] = []
        self.open: deque[tuple] = deque()
        self.state, self.step = NOTHING, 0

    def add(self, turn: int | None, role: str, text: str, said_before: bool) -> list[tuple]:
        end = text.rstrip(WHITE)
        fault = "blank" if not end else "duplicate" if said_before else "truncated" if end[-1] not in ".!?" else None
        self.new.append((role[:1], fault))
        self.open.append((turn, role, text if fault in (None, "truncated") else None, fault))
        return self.settle(False) if len(self.new) == BLOCK else []

    def settle(self, last: bool) -> list[tuple]:
        """The edits that no later turn can change; all of them after the last turn."""
        paths = _advance(self.paths, self.new, last)
        least = min(cost for cost, _ in paths.values())
        paths = {s: p for s, p in paths.items() if p[0] <= least + HOPELESS}
        letters = commonprefix([letters for _, letters in paths.values()])
        self.paths, self.new = {s: (cost - least, rest[len(letters):]) for s, (cost, rest) in paths.items()}, []
        edits = [self._edit(LETTERS[x]) for x in letters]
        if last and not self.step:
            edits.append((self.conv_id, 0, *[None] * 7))
        return edits

    def _edit(self, letter: str) -> tuple:
        self.step += 1
        turn, old, text, fault = (None, None, "", None) if letter == "I" else self.open.popleft()
        if letter == "D":
            return self.conv_id, self.step, letter, 3, turn, old, None, None, fault
        if letter == "K":
            role, self.state = old, old[:1]
        else:
            role = "assistant" if self.state == USER else "user"
            self.state = role[:1]
        return self.conv_id, self.step, letter, 2 * (letter != "K") + (fault is not None), turn, old, role, text, fault


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        edits = []
        for conv_id, turn, role, text, said_before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or conv_id != now.conv_id:
                edits += now.settle(True) if now else []
                now = _Conversation(conv_id)
            if role is not None or text is not None:
                edits += now.add(turn, role or "", text or "", said_before)
        yield _batch(edits)
    if now:
        yield _batch(now.settle(True))


def _batch(edits: list[tuple]) -> pa.RecordBatch:
    columns = zip(*edits, strict=True) if edits else [[]] * len(EDITS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, EDITS, strict=True)], schema=EDITS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation sound, with the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A
    conversation's turns are taken in the order of ``turn`` (null first), then role and text;
    equal rows are turns of their own. A null role or text counts as empty. A row with neither
    holds no turn, but its conversation is listed. Rows without a conv_id form one conversation.

    One row for each edit: ``step`` from 1, ``edit`` (its letter), ``cost``, ``turn``,
    ``old_role`` and ``fault`` (blank, duplicate, truncated) of the turn as it was, and ``role``
    and ``text`` of the repaired turn (null: deleted). A conversation without edits has one row
    with step 0 and nulls. Rows of a conversation follow one another in order, which
    :func:`summarise_repairs` relies on.
    """
    said = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")).repartition("conv_id")
    # The same rows meet in the same partition, so this window needs no shuffle of its own.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = said.withColumn("said_before", F.row_number().over(same) > 1)
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text", "said_before")]
    return said.sortWithinPartitions(*order).mapInArrow(_repair, EDITS_DDL)


SUMMARY_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
SOUND_PAIRS = {"su", "ua", "au"}


class _Summary:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.audit, self.cost, self.illegal = conv_id, [], 0, 0
        self.first = self.last = None
        self.distinct = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.before = None
        self.text = hashlib.sha256()
        self.lines = 0

    def add(self, edit: str | None, cost: int, turn: int | None, old_role: str | None, role: str | None, text: str | None, fault: str | None) -> None:
        if edit is None:
            return
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            self.illegal += self.before is not None and self.before + old_role[:1] not in SOUND_PAIRS
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.distinct += 1
        if role is not None:
            self.text.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    names = [part.split()[0] for part in SUMMARY_DDL.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    now = None
    for batch in batches:
        rows = []
        for conv_id, *edit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "cost", "turn", "old_role", "role", "text", "fault")), strict=True):
            if now is None or conv_id != now.conv_id:
                rows += [now.row()] if now else []
                now = _Summary(conv_id)
            now.add(*edit)
        yield batch_of(rows)
    if now:
        yield batch_of([now.row()])


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`: faults, cost, letters, digest.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the
    neighbouring turns whose roles may not follow each other, both before the repair. The
    digest is over the repaired turns as ``role:text`` lines. ``edits`` must come as that
    function returns them, not shuffled.
    """
    return edits.mapInArrow(_summarise, SUMMARY_DDL)
