"""Remove word passages that already occur in an earlier document.

Level-wise doubling: passages are looked for at a short length first, and only
those found more than once are looked at again at about twice that length, up
to the wanted window. So the many windows that occur once, nearly all of them,
are never shuffled at full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratingkit.llm.groups import text_groups, utf8
from ratingkit.llm.words import NOT_SPACE, Block, blocks, windows

_SENT = "grp int, bucket int, keys array<long>, docs array<long>"
_REPLY = "grp int, keys array<long>"
_SPANS = "spans array<struct<first: int, last: int>>"


def levels(window: int) -> list[int]:
    """Window lengths, shortest first; two overlapping windows of one level make one of the next."""
    out = [window]
    while out[0] > 8:
        out.insert(0, out[0] // 2 + 1)
    return out


def remove_repeated_passages(docs: DataFrame, window: int = 13, with_text: bool = True) -> DataFrame:
    """Each document without the words of passages that an earlier document has.

    Words are runs of characters other than ASCII white space, unchanged. A
    window is ``window`` consecutive words of one document. A word goes when
    some window over it occurs, word for word, in a document with a smaller
    ``doc_id``; all windows are judged on the texts as given.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` of the words left (joined by one blank), ``spans`` (first
    and last word of each removed run) and, unless ``with_text`` is false, the
    words left as ``kept``. A null text has no words. Rows that repeat a
    ``doc_id`` are one document and lose nothing to each other; a null id is the
    smallest of all. Windows are compared by 64-bit hashes.
    """
    texts, n = text_groups(docs)
    steps, replies = levels(window), None
    for k, length in enumerate(steps):
        send = _sender(steps[k - 1] if k else None, length, steps[k + 1] if length != window else None, n)
        if replies is None:
            sent = texts.groupBy("grp").applyInArrow(send, _SENT)
        else:
            sent = texts.groupBy("grp").cogroup(replies.groupBy("grp")).applyInArrow(send, _SENT)
        replies = sent.groupBy("bucket").applyInArrow(_earlier if length == window else _repeated, _REPLY)
    schema = f"doc_id long, n_words long, n_removed long, kept_sha256 string, {_SPANS}" + ", kept string" * with_text
    return (
        texts.groupBy("grp")
        .cogroup(replies.groupBy("grp"))
        .applyInArrow(lambda table, found: _removed(table, found, window, with_text), schema)
    )


def _hashed(texts: list[bytes], ids: np.ndarray) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks with each word's hash, its document's id and how many words its document has from it on."""
    for block in blocks(texts, NOT_SPACE):
        counts = np.diff(block.bounds)
        left = np.repeat(block.bounds[1:], counts) - np.arange(len(block.starts))
        yield block, block.hashes(), np.repeat(ids[block.first : block.last], counts), left


def _anchors(short: np.ndarray, length: int, longer: int) -> np.ndarray:
    """For each window of ``longer`` words, which of its windows of ``length`` words has the smallest hash.

    Equal windows choose the same, so a longer window can only be repeated if its anchor is.
    """
    spread = longer - length + 1
    if len(short) < spread:
        return np.zeros(0, np.int64)
    best = np.arange(len(short) - spread + 1)
    for i in range(1, spread):
        here = np.arange(i, i + len(best))
        best = np.where(short[here] < short[best], here, best)
    return best


def _sender(previous: int | None, length: int, following: int | None, n: int) -> Callable[..., pa.Table]:
    """What a group tells the others about its windows of ``length`` words.

    Only windows whose anchor was found repeated at the ``previous`` length
    count, and on all but the last level only those that are themselves the
    anchor of a window of the ``following`` length. A window goes out once per
    group, with the smallest document id on the last level; before, twice if
    several documents of the group have it.
    """

    def send(table: pa.Table, found: pa.Table | None) -> pa.Table:
        texts, ids = _by_id(table)
        repeated = None if found is None else _all_keys(found)
        keys, docs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, words, doc, left in _hashed(texts, ids):
            here = windows(words, length)
            fits = left[: len(here)] >= length
            if previous:
                below = windows(words, previous)
                fits &= _is_in(below[_anchors(below, previous, length)].view(np.int64), repeated)
            if following:
                anchors = _anchors(here, length, following)
                chosen = np.zeros(len(here), bool)
                chosen[anchors[left[: len(anchors)] >= following]] = True
                fits &= chosen
            keys.append(here[fits].view(np.int64))
            docs.append(doc[: len(here)][fits])
        return _by_bucket(table["grp"], *_distinct(np.concatenate(keys), np.concatenate(docs), following is not None), n)

    return send if previous else lambda table: send(table, None)


def _by_id(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """A group's texts and ids, smallest id first; null is the smallest."""
    ids = pc.fill_null(table["doc_id"], np.iinfo(np.int64).min).to_numpy()
    order = np.argsort(ids, kind="stable")
    texts = utf8(table["text"])
    return [texts[i] for i in order], ids[order]


def _distinct(keys: np.ndarray, docs: np.ndarray, twice: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their first document; ``twice`` repeats those that have another one."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    if twice and len(first):
        final = np.append(first[1:], len(keys)) - 1
        first = np.sort(np.concatenate([first, final[docs[final] != docs[first]]]))
    return keys[first], docs[first]


def _by_bucket(groups: pa.ChunkedArray, keys: np.ndarray, docs: np.ndarray, n: int) -> pa.Table:
    bucket = keys.view(np.uint64) % np.uint64(n)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    grp = groups[0].as_py() if len(groups) else 0
    return pa.table(
        {
            "grp": pa.array(np.full(len(used), grp, np.int32)),
            "bucket": pa.array(used.astype(np.int32)),
            "keys": pa.ListArray.from_arrays(offsets, keys[order]),
            "docs": pa.ListArray.from_arrays(offsets, docs[order]),
        }
    )


def _repeated(sent: pa.Table) -> pa.Table:
    """To each group, the keys of its own that were sent more than once."""
    keys = _flat(sent["keys"])
    _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    return _replies(sent, keys, times[place] > 1)


def _earlier(sent: pa.Table) -> pa.Table:
    """To each group, the keys that another group has in an earlier document."""
    keys, docs = _flat(sent["keys"]), _flat(sent["docs"])
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    least = np.empty(len(keys), np.int64)
    least[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return _replies(sent, keys, least < docs)


def _replies(sent: pa.Table, keys: np.ndarray, chosen: np.ndarray) -> pa.Table:
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(sent["keys"]).to_numpy())])
    offsets = np.concatenate([[0], np.cumsum(chosen)])[ends].astype(np.int32)
    return pa.table({"grp": sent["grp"], "keys": pa.ListArray.from_arrays(offsets, keys[chosen])})


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in lists.chunks)])


def _all_keys(replies: pa.Table) -> np.ndarray:
    return np.sort(_flat(replies["keys"]))


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _removed(table: pa.Table, found: pa.Table, window: int, with_text: bool) -> pa.Table:
    """Take out of a group's texts what earlier documents have, in this group or another."""
    texts, ids = _by_id(table)
    earlier = _all_keys(found)
    parts = [(block, windows(words, window).view(np.int64), doc, left) for block, words, doc, left in _hashed(texts, ids)]
    keys = np.concatenate([np.zeros(0, np.int64), *(h[left[: len(h)] >= window] for _, h, _, left in parts)])
    docs = np.concatenate([np.zeros(0, np.int64), *(doc[: len(h)][left[: len(h)] >= window] for _, h, doc, left in parts)])
    keys, docs = _distinct(keys, docs, False)
    rows = []
    for block, hashes, doc, left in parts:
        here = doc[: len(hashes)]
        gone = np.zeros(len(left) + 1, np.int64)
        if len(hashes):
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            hit = (left[: len(hashes)] >= window) & (_is_in(hashes, earlier) | ((docs[at] < here) if len(keys) else False))
            gone[: len(hashes)] += hit
            gone[window : window + len(hashes)] -= hit
        covered = np.cumsum(gone)[:-1] > 0
        for i in range(block.last - block.first):
            rows.append(_row(texts[block.first + i], covered[block.bounds[i] : block.bounds[i + 1]], with_text))
    columns = dict(zip(["n_words", "n_removed", "kept_sha256", "spans", "kept"], zip(*rows), strict=False)) if rows else {}
    order = np.argsort(pc.fill_null(table["doc_id"], np.iinfo(np.int64).min).to_numpy(), kind="stable")
    out = {
        "doc_id": table["doc_id"].take(pa.array(order)),
        "n_words": pa.array(columns.get("n_words", ()), pa.int64()),
        "n_removed": pa.array(columns.get("n_removed", ()), pa.int64()),
        "kept_sha256": pa.array(columns.get("kept_sha256", ()), pa.string()),
        "spans": pa.array(columns.get("spans", ()), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    }
    return pa.table(out | ({"kept": pa.array(columns.get("kept", ()), pa.string())} if with_text else {}))


def _row(text: bytes, covered: np.ndarray, with_text: bool) -> tuple:
    words, spans = text.split(), []
    if covered.any():
        edge = np.flatnonzero(np.diff(covered.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
        spans = [{"first": int(a), "last": int(b) - 1} for a, b in zip(edge[::2], edge[1::2], strict=True)]
        kept = b" ".join(w for w, c in zip(words, covered.tolist(), strict=True) if not c)
    else:
        kept = b" ".join(words)
    row = (len(words), int(covered.sum()), hashlib.sha256(kept).hexdigest(), spans)
    return (*row, kept.decode()) if with_text else row
