"""Find stretches of a text that repeat a few words over and over, and collapse them.

A stretch with period q keeps its word at every multiple of q, so it is enough to
test a grid of step q for each q: n + n/2 + n/3 + ... places in all. Where
the grid matches, the stretch is extended both ways by the longest common extension of
two suffixes, answered from a sparse suffix array: only suffixes that start in a
difference cover are sorted, and any two suffixes reach the cover together within a few
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.groups import utf8
from ratingkit.llm.words import NOT_SPACE, Block, blocks

#: Every difference modulo 32 is one of two of these numbers.
COVER_STEP = 32
COVER = (0, 1, 2, 3, 4, 9, 14, 19, 24)
#: Grid matches that are extended together.
MATCHES = 1 << 18

_SCHEMA = "doc_id long, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _meeting_points() -> np.ndarray:
    """For suffixes that start at i and j modulo the step: how many words until both are in the cover."""
    out = np.full((COVER_STEP, COVER_STEP), COVER_STEP, np.int64)
    for a in COVER:
        for b in COVER:
            shift = np.arange(COVER_STEP)
            i, j = (a - shift) % COVER_STEP, (b - shift) % COVER_STEP
            out[i, j] = np.minimum(out[i, j], shift)
    return out


_MEET = _meeting_points()


class Extensions:
    """How far the suffixes of a row of words agree.

    ``words`` are numbers from 0 on; its end must differ from all else in it, so
    that no suffix is the beginning of another.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.full(COVER_STEP, -1, words.dtype))
        starts = np.arange(0, len(words), COVER_STEP)[:, None] + np.array(COVER)
        self._at = np.sort(starts[starts < len(words)])
        self._index = np.zeros(len(words), np.int32)
        self._index[self._at] = np.arange(len(self._at))
        rank, order = self._first_ranks()
        levels, step = [rank], COVER_STEP
        while len(order) and rank[order[-1]] + 1 < len(order):
            # The suffix that starts ``step`` words on is in the cover too.
            ahead = self._at + step
            inside = ahead < len(words)
            following = np.zeros(len(rank), np.int64)
            following[inside] = rank[self._index[ahead[inside]]] + 1
            key = rank.astype(np.int64) * (len(rank) + 1) + following
            order = np.argsort(key, kind="stable")
            rank = _dense(key, order)
            levels.append(rank)
            step *= 2
        self._rank = rank
        self._table = self._minima(self._neighbours(levels, order))

    def _first_ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Ranks by the first words alone, as many as the cover's step."""
        rank, size = self.words.astype(np.int64) + 1, 1
        while size < COVER_STEP:
            joined = rank * (int(rank.max(initial=0)) + 1) + np.append(rank[size:], np.zeros(size, np.int64))
            rank = np.unique(joined, return_inverse=True)[1] if size < COVER_STEP // 2 else joined
            size *= 2
        own = rank[self._at]
        order = np.argsort(own, kind="stable")
        return _dense(own, order), order

    def _neighbours(self, levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Common words of each sorted suffix with the one before it."""
        a, b = self._at[order[:-1]].copy(), self._at[order[1:]].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = (a < len(self._index)) & (b < len(self._index))
            x, y = (levels[k][self._index[np.where(inside, p, 0)]] for p in (a, b))
            step = np.where(inside & (x == y), COVER_STEP << k, 0)
            a, b, common = a + step, b + step, common + step
        return common + self._compared(a, b, np.full(len(a), COVER_STEP))

    def _minima(self, row: np.ndarray) -> list[np.ndarray]:
        """Least values of all stretches of 1, 2, 4, ... entries."""
        table = [row.astype(np.int32)]
        while 2 << (len(table) - 1) <= len(row):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words by comparing them one by one, up to ``most``."""
        common = np.zeros(len(i), np.int64)
        live = np.flatnonzero(most > 0)
        last = len(self.words) - 1
        while len(live):
            here = common[live]
            same = self.words[np.minimum(i[live] + here, last)] == self.words[np.minimum(j[live] + here, last)]
            live = live[same]
            common[live] += 1
            live = live[common[live] < most[live]]
        return common

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from places ``i`` and ``j`` on; the two must differ."""
        few = _MEET[i % COVER_STEP, j % COVER_STEP]
        out = self._compared(i, j, few)
        far = np.flatnonzero((out == few) & (np.maximum(i, j) + few < len(self._index)))
        x = self._rank[self._index[i[far] + few[far]]]
        y = self._rank[self._index[j[far] + few[far]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        size = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(size):
            of = size == k
            row = self._table[k]
            out[far[of]] += np.minimum(row[low[of]], row[high[of] - (1 << int(k))])
        return out


def _dense(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks from 0 on, equal for equal keys."""
    if not len(order):
        return np.zeros(0, np.int32)
    new = np.concatenate([[False], key[order[1:]] != key[order[:-1]]])
    out = np.empty(len(key), np.int32)
    out[order] = np.cumsum(new)
    return out


def find_runs(words: np.ndarray, longest: int, times: int = 4, least: int = 6) -> np.ndarray:
    """Rows of (start, end, period) for each run in a row of word numbers, by start and period.

    A run is a stretch with smallest period q, at least ``times`` times q and
    ``least`` words long, that can't be longer with that period. ``words`` may hold
    several texts if each ends in a number of its own; ``longest`` is the number
    of words of the longest. ``times`` is at least 2.
    """
    found, waiting, n_waiting, tables = [np.zeros((0, 3), np.int64)], [], 0, None

    def extended() -> np.ndarray:
        nonlocal tables
        if tables is None:
            tables = Extensions(words), Extensions(np.append(words[::-1], words.max(initial=0) + 1))
        at, period = (np.concatenate(c) for c in zip(*waiting, strict=True))
        forward, backward = tables
        end = at + period + forward.common(at, at + period)
        mirrored = len(words) - at
        inner = at > 0
        start = at.copy()
        start[inner] -= backward.common(mirrored[inner], mirrored[inner] - period[inner])
        rows = np.stack([start, end, period], axis=1)
        return _smallest_periods(rows[end - start >= np.maximum(least, times * period)])

    for q in range(1, longest // times + 1):
        grid = words[::q]
        same = grid[1:] == grid[:-1]
        # The first grid place of a run has as many equal ones after it.
        for k in range(1, times - 1):
            same = same[:-1] & (grid[k + 1 :] == grid[k:-1])[: len(same) - 1]
        hit = np.flatnonzero(same) * q
        if len(hit):
            waiting.append((hit, np.full(len(hit), q)))
            n_waiting += len(hit)
            if n_waiting >= MATCHES:
                found.append(extended())
                waiting, n_waiting = [], 0
    if waiting:
        found.append(extended())
    rows = _smallest_periods(np.concatenate(found))
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _smallest_periods(rows: np.ndarray) -> np.ndarray:
    """One row per stretch. Multiples of a run's period give the same stretch."""
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[new]


def _block_rows(block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text of a block: its number of words, its runs and which words stay."""
    sizes = np.diff(block.bounds)
    number = np.unique(block.hashes(), return_inverse=True)[1]
    # A number of its own after each text keeps runs inside it.
    ends = number.max(initial=-1) + 1 + np.arange(len(sizes))
    row = np.insert(number, block.bounds[1:], ends)
    first = block.bounds[:-1] + np.arange(len(sizes))
    runs = find_runs(row, int(sizes.max(initial=0)))
    dropped = np.zeros(len(row) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    stays = np.cumsum(dropped)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(row)))
    for size, at, low, high in zip(sizes.tolist(), first.tolist(), cuts[:-1], cuts[1:], strict=True):
        yield size, runs[low:high] - [at, at, 0], stays[at : at + size]


def repetitions(docs: DataFrame) -> DataFrame:
    """Each document's runs of repeated words, and its text with each run cut to one period.

    Words are runs of characters other than ASCII white space, compared
    unchanged. A run is a stretch of words with smallest period q (words q apart are equal), at
    least 6 words and 4 times q long, that no neighbouring word extends. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row, also for repeated ids: ``doc_id``, ``n_words``, ``runs`` (``start`` counted in
    words from 0, ``length``, ``period``; by start, then period) and ``collapsed``: the
    words, joined by one blank, without those that come after the first period of a
    run. A null or blank text has no words and no runs. Texts are
    compared by 64-bit hashes of their words.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            # Texts of like length share a block, so that short ones aren't searched for long periods.
            order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
            rows: list[tuple] = [()] * len(texts)
            at = 0
            for block in blocks([texts[i] for i in order], NOT_SPACE):
                for size, runs, stays in _block_rows(block):
                    words = texts[order[at]].split()
                    if len(runs):
                        words = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
                    spans = [{"start": a, "length": b - a, "period": q} for a, b, q in runs.tolist()]
                    rows[order[at]] = size, spans, b" ".join(words)
                    at += 1
            sizes, runs, kept = zip(*rows, strict=True) if rows else ((), (), ())
            span = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(span)), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, _SCHEMA)
