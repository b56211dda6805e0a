"""Repair the order of roles in conversations with as few edits as possible.

Rows are repartitioned by conversation and sorted by turn, last turn first. One pass
over that stream carries, for each state that a repaired conversation can be in, the
least cost of all later rows, and notes in one byte per row which edit each state
should take. At the first turn the notes are read back in order and the
edits carried out. A conversation too long for memory is kept in a scratch file meanwhile.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
#: Edits by letter, in the order in which equally cheap ones are preferred.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
COSTS = (4, 3, 0, 3)
TRUNCATED_COST = 3
#: What a repaired conversation has had so far: nothing, a system turn alone, or a last turn by user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that may follow, if it is one by user or assistant.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = (None, "blank", "duplicate", "truncated")
#: Characters of one conversation held in memory before it goes to a scratch file.
HELD_CHARS = 32 << 20
OUTPUT_CHARS = 4 << 20

_INITIALS = {"s": 0, "u": 1, "a": 2}
_FAR = 1 << 20
_STEP = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("step", pa.int64()),
        *[(name, pa.string()) for name in ("edit", "role", "text")],
        ("turn", pa.int64()),
        *[(name, pa.string()) for name in ("given_role", "fault")],
    ]
)
_STEP_SQL = "conv_id long, step long, edit string, role string, text string, turn long, given_role string, fault string"


def _kept(state: int, initial: int) -> int | None:
    """The state after a kept turn with this initial, or None where it may not stand."""
    if initial == 0:
        return SYSTEM if state == NOTHING else None
    return NEXT[state] if initial == NEXT[state] - 1 else None


@lru_cache(maxsize=None)
def _before(initial: int, fault: int, later: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs per state before a row, given those after it, and each state's edit (two bits each).

    Only the differences between the costs count, so the least is always 0 and there
    are few combinations.
    """
    costs, edits = [], []
    for state in range(4):
        options = [(later[state] + COSTS[DELETE], DELETE)]
        if fault not in (1, 2):
            extra = TRUNCATED_COST if fault == 3 else 0
            if (following := _kept(state, initial)) is not None:
                options.append((later[following] + COSTS[KEEP] + extra, KEEP))
            options.append((later[NEXT[state]] + COSTS[REROLE] + extra, REROLE))
        cost, edit = min(options)
        costs.append(cost)
        edits.append(edit)
    _insert(costs, edits)
    least = min(costs)
    return tuple(min(c - least, _FAR) for c in costs), sum(e << 2 * s for s, e in enumerate(edits))


def _insert(costs: list[int], edits: list[int]) -> None:
    """Let each state insert a turn first, where that is cheaper or comes first among equals."""
    for _ in range(4):
        for state in range(4):
            option = (costs[NEXT[state]] + COSTS[INSERT], INSERT)
            if option < (costs[state], edits[state]):
                costs[state], edits[state] = option


def _ended() -> tuple[int, ...]:
    costs = [0, _FAR, _FAR, 0]
    _insert(costs, [DELETE] * 4)
    return tuple(costs)


_END = _ended()


class _Tape:
    """Rows of one conversation, written last turn first and read back in order."""

    def __init__(self) -> None:
        self._rows: list[tuple] = []
        self._chars = 0
        self._file = None
        self._parts: list[int] = []

    def add(self, row: tuple, chars: int) -> None:
        self._rows.append(row)
        self._chars += chars + 100
        if self._chars > HELD_CHARS:
            self._file = self._file or tempfile.TemporaryFile()
            self._parts.append(self._file.tell())
            pickle.dump(self._rows, self._file)
            self._rows, self._chars = [], 0

    def __iter__(self) -> Iterator[tuple]:
        yield from reversed(self._rows)
        for at in reversed(self._parts):
            self._file.seek(at)
            yield from reversed(pickle.load(self._file))
        if self._file:
            self._file.close()


def _edited(conv: int | None, tape: _Tape) -> Iterator[tuple]:
    """Carry out the noted edits of one conversation, from its first turn on."""
    state = NOTHING
    step = 0
    for turn, role, text, fault, edits in tape:
        while (edit := edits >> 2 * state & 3) == INSERT:
            state = NEXT[state]
            yield conv, step, "I", ROLES[state], "", None, None, None
            step += 1
        new_role, new_text = role, text
        if edit == DELETE:
            new_role = new_text = None
        elif edit == REROLE:
            state = NEXT[state]
            new_role = ROLES[state]
        else:
            state = _kept(state, _INITIALS[role[0]])
        yield conv, step, LETTERS[edit], new_role, new_text, turn, role, FAULTS[fault]
        step += 1
    while state in (SYSTEM, USER):
        state = NEXT[state]
        yield conv, step, "I", ROLES[state], "", None, None, None
        step += 1


def _all_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The edits of every conversation in a sorted stream; one may span many batches."""
    current, tape, costs = None, _Tape(), _END
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")), strict=True)
        for conv, turn, role, text, fault in rows:
            if conv != current:
                yield from _edited(current, tape)
                current, tape, costs = conv, _Tape(), _END
            costs, edits = _before(_INITIALS.get(role[:1], 3), fault, costs)
            tape.add((turn, role, text, fault, edits), len(text))
    yield from _edited(current, tape)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, chars = [], 0
    for row in _all_edited(batches):
        out.append(row)
        chars += len(row[4] or "") + 100
        if chars > OUTPUT_CHARS:
            yield _batch(out, _STEP)
            out, chars = [], 0
    if out:
        yield _batch(out, _STEP)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation an optional system turn, then user and assistant in turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows
    are taken by turn (null first; equal turns by role, then text). A null role
    or text is empty, and rows with a null ``conv_id`` are one conversation. Roles count by their first
    letter: s, u or a. A row's first fault is ``blank`` (only ASCII white space),
    ``duplicate`` (an earlier row has its role and text) or ``truncated``
    (no full stop, exclamation or question mark at the end).

    A row may be kept (K, free), get the role user or assistant (R, costs 3) or be
    deleted (D, 4); empty turns by user or assistant may be inserted (I, 3). Blank and
    duplicate rows must go; a truncated one that stays costs 3 more. A conversation may end up empty,
    but not with a system or user turn last. Of equally cheap edits, those
    whose letters come first in the alphabet are taken.

    Returns one row per edit, each conversation's in order within one partition: ``conv_id``, ``step`` from
    0, ``edit``, ``role`` and ``text`` as repaired (null if deleted), and of the row edited its ``turn``,
    ``given_role`` and ``fault``. :func:`summary` gives one row per conversation.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.repartition("conv_id")
    # Both windows' keys begin with the conversation, so rows move once.
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    earlier = Window.partitionBy("conv_id", digest).orderBy(F.asc_nulls_first("turn"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(end == "", 1)
        .when(F.col("_copy") > 1, 2)
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), 3)
        .otherwise(0)
    )
    rows = rows.withColumn("_copy", F.row_number().over(earlier)).withColumn("fault", fault)
    last_first = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("_copy")]
    rows = rows.sortWithinPartitions("conv_id", *last_first).select("conv_id", "turn", "role", "text", "fault")
    return rows.mapInArrow(_steps, _STEP_SQL)


_SUMMARY = pa.schema(
    [
        *[(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        *[(name, pa.string()) for name in ("audit", "repaired_sha256")],
    ]
)
_SUMMARY_SQL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Summary:
    """What :func:`summary` says of one conversation, gathered step by step."""

    def __init__(self, conv: int | None):
        self.conv, self.cost, self.illegal, self.turns = conv, 0, 0, 0
        self.first = self.last = self.initial = None
        self.faults = dict.fromkeys(FAULTS[1:], 0)
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, edit: str, role: str | None, text: str | None, turn: int | None, given: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[LETTERS.index(edit)] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        initial = given[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, out = None, []
    for batch in batches:
        for conv, step, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not step:
                if current:
                    out.append(current.row())
                current = _Summary(conv)
            current.add(*rest)
        if len(out) > 10_000:
            yield _batch(out, _SUMMARY)
            out = []
    if current:
        yield _batch([*out, current.row()], _SUMMARY)


def summary(steps: DataFrame) -> DataFrame:
    """One row per conversation that :func:`repair` edited; ``steps`` must be its result as returned.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the first and the
    last; the rows with each first fault, ``blank``, ``duplicate`` and ``truncated``;
    ``illegal``, neighbouring rows as given whose roles may not follow each other;
    ``cost`` of the edits; ``audit``, their letters; and ``repaired_sha256`` of the repaired
    lines ``role:text``, joined by line breaks.
    """
    return steps.mapInArrow(_summaries, _SUMMARY_SQL)
