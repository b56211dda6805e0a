"""Byte-level BPE encoding and decoding that encodes each distinct word once.

Texts are cut into pre-tokens; every group of documents sends its distinct ones
to be encoded, each once in the whole corpus, and puts the returned ids back at
the places where the pre-tokens stand. Decoding looks each id's bytes up in the
table of the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from ratingkit.llm.groups import GROUP_BYTES, packed, text_groups, unpacked
from ratingkit.llm.words import mix, prefix_sums, span_hashes

#: The split pattern that the vocabulary's rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 18
_END, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)


def read_ranks(path: str) -> bytes:
    """The rank file, one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def token_table(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one row, by id, and where each begins."""
    table = sorted((int(b), base64.b64decode(a)) for a, b in map(bytes.split, ranks.splitlines()) if a)
    tokens = [b""] * (table[-1][0] + 1)
    for i, t in table:
        tokens[i] = t
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else."""
    table = np.full(0x110001, _OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_SPACE, r"\s"), (_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
        table[[ord(c) for c in regex.findall(pattern, every)]] = kind
    table[0x110000] = _END
    return table


def pretokens(points: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts begin, as PATTERN splits them.

    ``points`` are code points; 0x110000 ends each text and begins a token of its own.
    """
    kind = _classes()[points]
    before = np.concatenate([[_END], kind[:-1]]).astype(np.uint8)
    after = np.append(kind[1:], _END)
    start = kind != before
    start[kind == _END] = True
    blank = (points == 0x20) & (after != _SPACE) & (after != _END)  # joins what follows
    start[1:] &= ~blank[:-1]
    # The last white space before other text stands alone or joins it, so it begins a token.
    start |= (kind == _SPACE) & (after != _SPACE) & (after != _END)
    quote = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & (after[:-1] == _LETTER))
    if len(quote):
        one = points[quote + 1]
        two = points[np.minimum(quote + 2, len(points) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quote[short | long] + 1] = False
        end = np.where(short, quote + 2, quote + 3)[short | long]
        start[end[end < len(points)]] = True
    return np.flatnonzero(start)


_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The pre-tokens of a group's texts: ``place`` gives for each which distinct one it is."""

    def __init__(self, texts: list[str], with_texts: bool = True):
        self.counts: list[np.ndarray] = []
        self._parts, hashes, starts, ends, first = [], [], [], [], 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) < CHUNK):
                size += len(texts[last]) + 1
                last += 1
            joined = "\0".join([*texts[first:last], ""])
            points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
            stops = np.cumsum([len(t) + 1 for t in texts[first:last]]) - 1
            points[stops] = 0x110000
            cuts = pretokens(points)
            sums = prefix_sums(mix((points.astype(np.uint64) + np.uint64(1)) * _STEP))
            bounds = np.searchsorted(cuts, stops)
            self.counts.append(np.diff(bounds, prepend=-1) - 1)
            inner = np.ones(len(cuts), bool)
            inner[bounds] = False
            own, end = cuts[inner], np.append(cuts[1:], len(points))[inner]
            hashes.append(span_hashes(sums, own, end))
            if with_texts:
                starts.append(own.astype(np.int32))
                ends.append(end.astype(np.int32))
                self._parts.append(joined)
            first = last
        texts.clear()  # a group's memory is short
        none = np.zeros(0, np.int32)
        self.counts = np.concatenate([none, *self.counts])
        self._offsets = np.concatenate([[0], np.cumsum([len(h) for h in hashes])]).astype(np.int64)
        self._starts, self._ends = np.concatenate([none, *starts]), np.concatenate([none, *ends])
        self.hashes, self._first, self.place = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *hashes]), return_index=True, return_inverse=True
        )
        self.place = self.place.astype(np.int32)

    def by_bucket(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of each distinct pre-token, and their order by bucket."""
        bucket = self.hashes % np.uint64(n)
        return bucket.astype(np.int32), np.argsort(bucket, kind="stable")

    def texts(self, which: np.ndarray) -> list[str]:
        at = self._first[which]
        part = np.searchsorted(self._offsets, at, "right") - 1
        spans = zip(part.tolist(), self._starts[at].tolist(), self._ends[at].tolist(), strict=True)
        return [self._parts[p][a:b] for p, a, b in spans]


def _sent(table: pa.Table, n: int) -> pa.Table:
    words = _Words(unpacked(table["text"]))
    bucket, order = words.by_bucket(n)
    texts = words.texts(order)
    used, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(texts))
    grp = table["grp"][0].as_py() if table.num_rows else 0
    return pa.table(
        {
            "grp": pa.array(np.full(len(used), grp, np.int32)),
            "bucket": pa.array(used),
            "words": pa.array(["".join(texts[a:b]) for a, b in zip(starts, ends, strict=True)], pa.string()),
            "sizes": pa.array([np.fromiter(map(len, texts[a:b]), np.int32, b - a) for a, b in zip(starts, ends, strict=True)], pa.list_(pa.int32())),
        }
    )


def _encoded(sent: pa.Table, ranks: bytes, kind: type) -> pa.Table:
    """Encode each distinct pre-token of a bucket once; every group gets the ids of those it sent, in its order."""
    # Whole pre-tokens: searching them for the split pattern again fails on very long ones.
    encode, known, rows = tokenizer(ranks)._encode_single_piece, {}, []
    for joined, sizes in zip(sent["words"].to_pylist(), sent["sizes"], strict=True):
        ends = np.cumsum(sizes.values.to_numpy()).tolist()
        ids = []
        for a, b in zip([0, *ends], ends, strict=False):
            word = joined[a:b]
            if (found := known.get(word)) is None:
                found = known[word] = np.array(encode(word)).astype(kind).tobytes()
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // np.dtype(kind).itemsize
        rows.append((np.frombuffer(b"".join(ids), kind), sizes))
    out = {"grp": sent["grp"], "bucket": sent["bucket"]}
    out["ids"] = pa.array([r[0] for r in rows], pa.list_(pa.from_numpy_dtype(kind)))
    return pa.table(out | {"counts": pa.array([r[1] for r in rows], pa.list_(pa.int32()))})


def _assembled(table: pa.Table, replies: pa.Table, n: int, ranks: bytes, with_ids: bool) -> pa.Table:
    """Each document's ids, in the order of its pre-tokens, and the bytes that they decode to."""
    words = _Words(unpacked(table["text"]), with_texts=False)
    _, order = words.by_bucket(n)
    replies = replies.sort_by("bucket")
    none = np.zeros(0, np.int32)
    ids = np.concatenate([none.astype(np.int16), *(x.values.to_numpy() for x in replies["ids"])])
    ids = ids.view(np.uint16) if ids.dtype == np.int16 else ids
    sizes = np.concatenate([none, *(x.values.to_numpy() for x in replies["counts"])]).astype(np.int64)
    size, start = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    size[order], start[order] = sizes, np.cumsum(sizes) - sizes
    token_bytes, token_starts = token_table(ranks)
    rows, first = [], 0
    for count in words.counts.tolist():
        place = words.place[first : first + count]
        first += count
        own = ids[_ranges(start[place], size[place])]
        decoded = token_bytes[_ranges(token_starts[own], token_starts[own + 1] - token_starts[own])].tobytes()
        listed = " ".join(map(str, own.tolist())).encode()
        row = (len(own), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest())
        rows.append((*row, own.astype(np.int32)) if with_ids else row)
    columns = list(zip(*rows, strict=True)) or [()] * 4
    out = {
        "doc_id": table["doc_id"],
        "n_tokens": pa.array(columns[0], pa.int64()),
        "ids_sha256": pa.array(columns[1], pa.string()),
        "decoded_sha256": pa.array(columns[2], pa.string()),
    }
    if with_ids:
        out["ids"] = pa.array(columns[3], pa.list_(pa.int32()))
    return pa.table(out)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size says, one range after the other."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)


def encode_and_decode(
    docs: DataFrame, ranks_path: str | None = None, with_ids: bool = True, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Encode every text to token ids and decode the ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``ranks_path`` is a rank file that Spark's driver can read; by default that
    of the folder ``TOKENIZER_DIR``. Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one blank),
    ``decoded_sha256`` (of the bytes that the ids decode to) and, unless
    ``with_ids`` is false, ``ids``. ``group_bytes`` of text are encoded together; less needs less memory and
    shuffles more. Special tokens are never made; a null text
    is empty and has no tokens.

    The vocabulary has a fixed size, so it goes to every task; words do not, so
    they are shuffled: per group of documents each distinct one once.
    """
    ranks = read_ranks(ranks_path or default_ranks())
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    # Ids of a vocabulary of this size fit 16 bits, as signed numbers; else 32.
    kind, sql = (np.int16, "smallint") if len(token_table(ranks)[1]) <= 1 << 16 else (np.int32, "int")
    texts, n = text_groups(docs, group_bytes)
    texts = packed(texts)
    sent = texts.groupBy("grp").applyInArrow(
        lambda table: _sent(table, n), "grp int, bucket int, words string, sizes array<int>"
    )
    replies = sent.groupBy("bucket").applyInArrow(
        lambda table: _encoded(table, shared.value, kind), f"grp int, bucket int, ids array<{sql}>, counts array<int>"
    )
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return (
        texts.groupBy("grp")
        .cogroup(replies.groupBy("grp"))
        .applyInArrow(lambda table, found: _assembled(table, found, n, shared.value, with_ids), schema)
    )
