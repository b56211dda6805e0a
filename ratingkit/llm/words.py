"""Split texts into words and hash them, a whole block of documents at a time.

A block is one byte buffer holding many texts. Word bounds and 64-bit word
hashes come from a few numpy passes over that buffer, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BLOCK_BYTES = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * _M1
    h = h ^ (h >> np.uint64(27))
    h = h * _M2
    return h ^ (h >> np.uint64(31))


_SYMBOL = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * BLOCK_BYTES)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _BASE_INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """What :func:`span_hashes` needs of a row of symbols, each given as a well mixed 64-bit number."""
    powers, _ = _tables(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans from ``starts`` to ``ends``; equal spans have equal ones, wherever they stand."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes in ``ranges`` (both ends included)."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but blank, tab, line breaks, vertical tab and form feed.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, lower-case letters and every byte of a non-ASCII character.
LETTER_OR_DIGIT = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Block:
    """Words of documents ``first`` to ``last - 1`` of a list of texts."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Word ``bounds[i]`` is the first of document ``first + i``.
    bounds: np.ndarray
    _sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of any other byte spans of the block."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        if self._sums is None:
            self._sums = prefix_sums(_SYMBOL[self.data])
        return span_hashes(self._sums, starts, ends)

    def owners(self) -> np.ndarray:
        """For each word, the index of its document in the list of texts."""
        return np.repeat(np.arange(self.first, self.last), np.diff(self.bounds))


def blocks(texts: list[bytes], kept: np.ndarray, lower: bool = False) -> Iterator[Block]:
    """Cut ``texts`` into blocks of about 256 KB (one text is never split) and find their words.

    ``kept`` flags the bytes that words consist of; the blank must not be one.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
            size += len(texts[last]) + 1
            last += 1
        joined = b" ".join(texts[first:last]) + b" "
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        edge = np.flatnonzero(np.diff(kept[data].view(np.int8), prepend=np.int8(0)))
        starts, ends = edge[::2], edge[1::2]
        sizes = np.fromiter((len(t) + 1 for t in texts[first:last]), np.int64, last - first)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        yield Block(first, last, data, starts, ends, np.searchsorted(starts, offsets))
        first = last


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, by doubling; the last ``length - 1`` have none."""
    if len(hashes) < length:
        return hashes[:0]
    have, out = 1, hashes
    while have < length:
        step = min(have, length - have)
        out = mix(out[: len(out) - step] * _BASE + out[step:])
        have += step
    return out


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that blocks give these words."""
    if not words:
        return np.zeros(0, np.uint64)
    (block,) = [b for b in blocks([" ".join(words).encode()], NOT_SPACE)]
    return block.hashes()
