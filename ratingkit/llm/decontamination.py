"""Find test items in documents, up to a share of edited characters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.workspace import materialize

#: The automaton of a block takes about 55 times as much memory in each task.
BLOCK_BYTES = 4 << 20


def normalised(text: str) -> str:
    """Lower-cased, with one blank for each run of white space."""
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``item`` cut into ``budget + 1`` parts, with their starts: that many edits leave one whole."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def edit_distance(item: str, text: str) -> tuple[int, int]:
    """Least edits between ``item`` and any part of ``text``, and where the first such part ends.

    Myers' algorithm: one column of the edit matrix in the bits of two numbers.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, distance = every, 0, len(item)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        x = equal | less
        d0 = (((x & more) + more) ^ more) | x
        right_more, right_less = less | (every & ~(d0 | more)), more & d0
        distance += bool(right_more & top) - bool(right_less & top)
        right_more, right_less = right_more << 1 & every, right_less << 1 & every
        more, less = right_less | (every & ~(d0 | right_more)), right_more & d0
        if distance < best[0]:
            best = (distance, at)
    return best


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int, str], ...], error_rate: float, min_chars: int) -> ahocorasick.Automaton:
    """Finds the pieces; each leads to the items that have it and where."""
    found: dict[str, list[tuple[int, int, int]]] = {}
    for number, (_, text) in enumerate(items):
        budget = int(len(text) * error_rate) if len(text) >= min_chars else 0
        for start, piece in pieces(text, budget):
            found.setdefault(piece, []).append((number, start, budget))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton


def _cuts_word(text: str, at: int) -> bool:
    """Whether letters or digits stand on both sides of a place."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def matches(text: str, items: tuple[tuple[int, str], ...], error_rate: float, min_chars: int = 0) -> Iterator[tuple[int, int, int]]:
    """Item id, least distance and end for each item in a normalised text.

    Items shorter than ``min_chars`` are found only without edits and as whole words.
    """
    return _matches(text, items, _automaton(items, error_rate, min_chars), min_chars)


def _matches(text: str, items: tuple[tuple[int, str], ...], automaton: ahocorasick.Automaton, min_chars: int) -> Iterator[tuple[int, int, int]]:
    best, tried = {}, set()
    if not len(automaton):
        return
    for last, (size, places) in automaton.iter(text):
        for number, start, budget in places:
            begin = last + 1 - size - start  # where the item would begin
            if best.get(number, (1,))[0] == 0 or (number, begin) in tried:
                continue
            item = items[number][1]
            if len(item) < min_chars:
                if not _cuts_word(text, begin) and not _cuts_word(text, last + 1):
                    best[number] = (0, last + 1)
                continue
            low = max(0, begin - budget)
            distance, end = edit_distance(item, text[low : begin + len(item) + 2 * budget + 1])
            tried.add((number, begin))  # further pieces of the same place begin here too
            if distance <= budget and distance < best.get(number, (len(item) + 1,))[0]:
                best[number] = (distance, low + end)
    for number, (distance, end) in sorted(best.items()):
        yield items[number][0], distance, end


def contaminated(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 40) -> DataFrame:
    """(``doc_id``, ``item_id``, ``edits``, ``end``) for every test item found in a document.

    Texts are lower-cased and runs of white space count as one blank. An item is
    found where some part of the document differs from it by at most
    ``error_rate`` of its characters (``edits``: inserted, deleted or replaced
    ones, the least over all places; ``end``: where the first such part ends).
    Items shorter than ``min_chars`` are found only without edits and as whole
    words: a few edits would turn them into something else. Null and blank items
    are left out. ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. A document without items has no row.

    Items go to the tasks in blocks of about 4 MB, one pass over the documents
    for each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    types = {"doc_id": pa.int64(), "item_id": pa.int64(), "edits": pa.int32(), "end": pa.int32()}
    found = None
    for shared in _blocks(items):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared.value, error_rate, min_chars)
            for batch in batches:
                out = [
                    (doc_id, *m)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                    for m in _matches(normalised(text or ""), shared.value, automaton, min_chars)
                ]
                columns = list(zip(*out, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

        own = rows.mapInArrow(search, "doc_id long, item_id long, edits int, end int")
        found = own if found is None else found.unionByName(own)
    return found


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 40) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which :func:`contaminated` finds no item."""
    at = docs.columns.index("text")
    for i, shared in enumerate(_blocks(items)):
        if i:  # so that no task holds the automata of two blocks
            docs = materialize(docs, "without_items")

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared.value, error_rate, min_chars)
            for batch in batches:
                texts = (normalised(t or "") for t in batch.column(at).to_pylist())
                yield batch.filter(pa.array([not any(_matches(t, shared.value, automaton, min_chars)) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _blocks(items: DataFrame) -> Iterator[Broadcast]:
    """Normalised items, in blocks of a size that every task can hold."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil(size / BLOCK_BYTES) or 1
    for i in range(n):
        block = items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == i).collect()
        texts = {(r.item_id, normalised(r.text)) for r in block}
        yield items.sparkSession.sparkContext.broadcast(tuple(sorted((r for r in texts if r[1]), key=str)))
