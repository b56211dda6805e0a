"""Find the languages of a text, also of one that mixes several.

Each word is seen as drawn from one of the languages, in unknown shares. The
likelihood of a word in a language comes from the letters that follow each pair of letters
there. Expectation maximisation estimates the shares; a language is added to
those a text is said to have only if that raises the text's likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.groups import utf8
from ratingkit.llm.words import Block, blocks, byte_class

#: Lower-case letters and every byte of a non-ASCII character.
LETTER = byte_class((0x61, 0x7A), (0x80, 0xFF))
BUCKETS = 1 << 17
#: What unseen letters count as having been seen, and how many letters there may be.
SMOOTHING, ALPHABET = 0.5, 40
#: Longer runs of letters are cut, for languages that don't part words by blanks.
WORD_BYTES = 32
#: The most that one word, however odd, says against a language.
WORD_EVIDENCE = 4.0
#: Gain in log-likelihood, per logarithm of the number of words, that each further language must bring.
PENALTY = 1.0
STEPS = 15
UNDETERMINED = "und"

_SHARES = "languages array<struct<lang: string, share: double>>"


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)


def _triples(block: Block) -> np.ndarray:
    """Each byte with the two before it, as one number; whatever is no letter counts as a blank."""
    data = np.where(LETTER[block.data], block.data, 0x20).astype(np.uint32)
    data = np.concatenate([np.full(2, 0x20, np.uint32), data])
    return data[:-2] << 16 | data[1:-1] << 8 | data[2:]


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, long ones cut, and for each text its first word."""
    pieces = (block.ends - block.starts - 1) // WORD_BYTES + 1
    ends = np.cumsum(pieces)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - pieces, pieces)
    return np.repeat(block.starts, pieces) + within * WORD_BYTES, np.concatenate([[0], ends])[block.bounds]


@dataclass
class Model:
    """What follows two letters in each language, as logarithms of smoothed shares."""

    langs: list[str]
    #: Per language: by hashed triple, and by pair.
    triples: np.ndarray = field(repr=False)
    pairs: np.ndarray = field(repr=False)

    def likelihoods(self, block: Block, starts: np.ndarray) -> np.ndarray:
        """Each word's likelihood in each language, relative to its best one."""
        out = np.empty((len(starts), len(self.langs)), np.float32)
        codes = _triples(block)
        # A word's end tells as much as its letters, so the blank behind it counts.
        counted = LETTER[block.data] | np.concatenate([[False], LETTER[block.data[:-1]]])
        triple, pair = _bucket(codes), codes >> 8
        for k in range(len(self.langs)):
            steps = (self.triples[k][triple] - self.pairs[k][pair]) * counted
            out[:, k] = np.add.reduceat(steps, starts)
        out -= out.max(axis=1, keepdims=True)
        return np.exp(np.maximum(out, -WORD_EVIDENCE))

    def shares(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the languages' shares, 0 for those that it doesn't have, and how sure the greatest is."""
        shares, sure = [np.zeros((0, len(self.langs)))], [np.zeros(0)]
        for block in blocks(texts, LETTER, lower=True):
            starts, bounds = _words(block)
            found, certainty = np.zeros((len(bounds) - 1, len(self.langs))), np.zeros(len(bounds) - 1)
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                found[some], certainty[some] = mixture(self.likelihoods(block, starts), bounds[some])
            shares.append(found)
            sure.append(certainty)
        return np.concatenate(shares), np.concatenate(sure)


def mixture(likely: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Choose each text's languages and estimate their shares.

    ``likely`` has a row per word and a column per language; ``first`` says where each text's
    words begin. Languages join one at a time: the one that would gain most, as long
    as the penalised likelihood grows. Also returns the probability of the greatest against
    the languages not chosen.
    """
    n, langs = len(first), likely.shape[1]
    sizes = np.diff(np.append(first, len(likely)))
    alone = np.add.reduceat(np.log(likely), first, axis=0).astype(float)
    shares = np.zeros((n, langs))
    shares[np.arange(n), alone.argmax(axis=1)] = 1
    best = alone.max(axis=1)
    live = np.arange(n)
    while len(live):
        rows = np.repeat(np.isin(np.arange(n), live), sizes)
        words, count = likely[rows], sizes[live]
        begin = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(live)), count)
        trial = shares[live]
        mixed = np.einsum("wl,wl->w", words, trial[owner])
        # Above 1 where a first small share of the language would raise the likelihood.
        gain = np.add.reduceat(words / mixed[:, None], begin, axis=0) / count[:, None]
        gain[trial > 0] = 0
        wanted = gain.max(axis=1) > 1
        if not wanted.any():
            break
        chosen = np.repeat(wanted, count)
        live, words, count, trial, gain = live[wanted], words[chosen], count[wanted], trial[wanted], gain[wanted]
        begin = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(live)), count)
        trial *= 0.7
        trial[np.arange(len(live)), gain.argmax(axis=1)] = 0.3
        for _ in range(STEPS):
            parts = words * trial[owner]
            parts /= parts.sum(axis=1, keepdims=True)
            trial = np.add.reduceat(parts, begin, axis=0) / count[:, None]
        total = np.add.reduceat(np.log(np.einsum("wl,wl->w", words, trial[owner])), begin)
        better = total - best[live] > PENALTY * np.log(count + 1)
        live = live[better]
        shares[live], best[live] = trial[better], total[better]
    others = np.where(shares > 0, -np.inf, alone - best[:, None])
    return shares, 1 / (1 + np.exp(np.minimum(others, 50)).sum(axis=1))


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def fit(docs: DataFrame, use: Column | None = None, sample_rows: int = 1000) -> Model:
    """Learn the languages named in ``lang`` from about ``sample_rows`` documents each.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``use`` restricts the rows that may be learned
    from. A hash of the id decides which are in the sample. Rows with nulls are left out. Letters are
    counted where the texts are; only the counts are gathered.
    """
    rows = docs.filter(F.lit(True) if use is None else use)
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.dropna()
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))  # one row per language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(F.broadcast(sizes), "lang").filter(place * F.col("_size") < sample_rows)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = utf8(batch.column("text"))
            for lang in sorted(set(langs)):
                codes = [np.zeros(0, np.uint32)]
                for block in blocks([texts[i] for i in np.flatnonzero(langs == lang)], LETTER, lower=True):
                    codes.append(_triples(block))
                seen, times = np.unique(np.concatenate(codes), return_counts=True)
                columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    counts = sample.select("text", "lang").mapInArrow(counted, "lang string, code int, n long")
    table = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    names = table["lang"].to_pylist()
    langs = sorted(set(names))
    place = {lang: k for k, lang in enumerate(langs)}
    lang = np.array([place[x] for x in names], np.int64)
    code, n = table["code"].to_numpy().astype(np.uint32), table["n"].to_numpy()
    triples, pairs = np.zeros((len(langs), BUCKETS), np.float32), np.zeros((len(langs), 1 << 16), np.float32)
    np.add.at(triples, (lang, _bucket(code)), n)
    np.add.at(pairs, (lang, code >> 8), n)
    return Model(langs, np.log(triples + SMOOTHING), np.log(pairs + SMOOTHING * ALPHABET))


def detect(docs: DataFrame, model: Model) -> DataFrame:
    """The languages of every document, from its whole text alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``; ``lang``, the language with the greatest share (the first by name
    among equals), or ``und`` if the text is null or has no letter or no language was learned; ``score``, from
    0 to 1, that language's share times its probability against languages the text isn't
    said to have; and ``languages``, all that it has with their shares, greatest first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, UNDETERMINED], object)
        struct = pa.struct([("lang", pa.string()), ("share", pa.float64())])
        for batch in batches:
            texts = utf8(batch.column("text"))
            if model.langs:
                shares, sure = model.shares(texts)
            else:
                shares, sure = np.zeros((len(texts), 0)), np.zeros(len(texts))
            top = shares.argmax(axis=1) if model.langs else np.zeros(len(texts), np.int64)
            score = shares.max(axis=1, initial=0) * sure
            for i in range(len(texts)):
                if not score[i] or texts[i].isascii() is False and not _has_letter(texts[i]):
                    top[i], score[i], shares[i] = len(model.langs), 0, 0
            mixed = [[{"lang": names[k], "share": s[k]} for k in np.argsort(-s, kind="stable")[: np.count_nonzero(s)]] for s in shares]
            columns = [batch.column("doc_id"), pa.array(names[top], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(mixed, pa.list_(struct))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "score", "languages"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, f"doc_id long, lang string, score double, {_SHARES}")
