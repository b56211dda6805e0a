"""Convolutional text classifier for toxicity.

It learns from all labelled documents: parts of them each improve a copy of the model where they lie, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.groups import utf8
from ratingkit.llm.words import LETTER_OR_DIGIT, blocks
from ratingkit.workspace import materialize

ROWS, SIZE = 1 << 16, 8
#: Filters see so many words in a row.
WIDTHS, FILTERS = (1, 2, 3), 4
#: Where scores are centred, and the threshold for languages without labels of their own.
THRESHOLD = 0.7
#: A word is the sum of the embeddings of itself and of its first bytes, so that compounds of a known stem are known.
STEMS = (4, 5)


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts, the embedding rows of each word and where each text's words begin."""
    for block in blocks(texts, LETTER_OR_DIGIT, lower=True):
        own = [block.hashes()]
        own += [block.hashes(ends=np.minimum(block.ends, block.starts + n)) for n in STEMS]
        salt = np.arange(len(own), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        yield ((np.stack(own, axis=1) + salt) % np.uint64(ROWS)).astype(np.int32), block.bounds


@dataclass
class Classifier:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offset: float
    #: Least score that counts as toxic, by language.
    thresholds: dict[str, float] = field(default_factory=dict)

    def _answers(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every filter's answer at every word, where each text begins in them, and the word vectors.

        Zero vectors stand between texts, so that no filter sees two of them.
        """
        words = self.embeddings[rows[:, 0]]
        for i in range(1, rows.shape[1]):
            words += self.embeddings[rows[:, i]]
        n, gap = len(bounds) - 1, max(WIDTHS)
        padded = np.zeros((len(words) + (n + 1) * gap, SIZE), np.float32)
        padded[np.arange(len(words)) + np.repeat(np.arange(n) * gap, np.diff(bounds))] = words
        seen = len(padded) - gap
        products = padded @ np.concatenate([f for filters in self.filters for f in filters], axis=1)
        answers, at = np.empty((seen, len(self.biases)), np.float32), 0
        for k, width in enumerate(WIDTHS):
            part = answers[:, k * FILTERS : (k + 1) * FILTERS]
            part[:] = products[:seen, at : at + FILTERS]
            for j in range(1, width):
                part += products[j : seen + j, at + j * FILTERS : at + (j + 1) * FILTERS]
            at += width * FILTERS
        return answers, bounds[:-1] + np.arange(n) * gap, padded

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1 for each text, higher for more toxic ones; of its words alone."""
        out = [np.zeros(0)]
        for rows, bounds in features(texts):
            answers, starts, _ = self._answers(rows, bounds)
            pooled = np.maximum.reduceat(answers, starts, axis=0)
            out.append(_sigmoid(np.maximum(pooled + self.biases, 0) @ self.weights + self.offset))
        return np.concatenate(out).astype(float)

    def flags(self, scores: np.ndarray, langs: list[str | None]) -> np.ndarray:
        return scores >= np.array([self.thresholds.get(x or "", THRESHOLD) for x in langs])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


#: Learning takes so many steps in all; after each round the parts' models are averaged.
STEPS, ROUNDS = 1600, 4
#: Labelled documents that one part learns from, and toxic ones that it needs at least.
PART_ROWS, PART_TOXIC = 8000, 16
#: Logits are counted in steps of this size to find thresholds.
LOGIT_STEP = 1e-3


def _classifier(state: np.ndarray) -> tuple[Classifier, list[np.ndarray]]:
    """The model whose numbers stand in ``state``, as views, and its parts but the offset."""
    shapes = [(ROWS, SIZE), *[(w, SIZE, FILTERS) for w in WIDTHS], *[(len(WIDTHS) * FILTERS,)] * 2]
    parts, at, flat = [], 0, state.reshape(-1)
    for shape in shapes:
        size = int(np.prod(shape))
        parts.append(flat[at : at + size].reshape(shape))
        at += size
    return Classifier(parts[0], parts[1:-2], parts[-2], parts[-1], float(flat[at])), parts


def _start(seed: int = 0) -> np.ndarray:
    """A model that knows nothing yet: the embeddings, a row each, then all other numbers in rows of the same size."""
    rng = np.random.default_rng(seed)
    n = len(WIDTHS) * FILTERS
    filters = [rng.normal(0, 0.3, w * SIZE * FILTERS) for w in WIDTHS]
    numbers = np.concatenate([rng.normal(0, 0.02, ROWS * SIZE), *filters, np.zeros(n), np.abs(rng.normal(0, 0.3, n)), [-1.0]])
    return np.append(numbers, np.zeros(-len(numbers) % SIZE)).astype(np.float32).reshape(-1, SIZE)


def _draws(rng: np.random.Generator, rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` of ``rows`` in random order; none comes again before all others have."""
    return np.concatenate([rng.permutation(rows) for _ in range(-(-n // len(rows)))])[:n]


def _learn(state: np.ndarray, squares: np.ndarray, texts: list[bytes], toxic: np.ndarray, turn: int, seed: int) -> None:
    """Improve ``state`` in place by one round of steps over the texts; ``squares`` are Adagrad's sums.

    Max pooling sends each text's error back to a few words only, so a step costs
    little more than scoring its texts.
    """
    rng = np.random.default_rng([seed, turn])
    (model, parts), (_, seen) = _classifier(state), _classifier(squares)
    own = []
    for rows, bounds in features(texts):
        own += [rows[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    steps = STEPS // ROUNDS
    kinds = [(np.flatnonzero(toxic == t), n) for t, n in ((True, 8), (False, 32))]
    # A round goes on until each text has been seen in one of its steps.
    steps = max(steps, *(-(-len(k) // n) for k, n in kinds))
    drawn = [_draws(rng, k, n * steps).reshape(steps, n) for k, n in kinds if len(k)]
    for step, batch in enumerate(np.concatenate(drawn, axis=1)):
        rate = 0.1 * (1 - (turn + step / steps) / ROUNDS) + 0.005
        # Leaving out half of the words each time keeps it from learning texts by heart.
        seen_words = [own[i][rng.random(len(own[i])) < 0.5] for i in batch]
        _step(model, seen_words, toxic[batch], parts, seen, rate)
    state.reshape(-1)[sum(p.size for p in parts)] = model.offset


def train(rows: DataFrame) -> Classifier:
    """Learn from every row's whole ``text``; one in five only serves to set the thresholds.

    ``rows`` needs ``doc_id``, ``text``, ``lang`` and ``toxic`` (0 or 1), none null but ``lang``. They are dealt
    into parts by their ids. In each round every part goes on from the same model, and what the parts made of each
    number is averaged, of embeddings over the parts that have the word. Without texts of both kinds every score is near 0 or 1.
    """
    checked = (F.pmod(F.xxhash64("doc_id", F.lit("checked")), F.lit(5)) == 0).alias("checked")
    rows = materialize(rows.select("doc_id", "text", "lang", "toxic", checked), "labelled_texts")
    state = _start()
    kinds = {(r["toxic"], r["checked"]): r["count"] for r in rows.groupBy("toxic", "checked").count().collect()}
    if len({t for t, _ in kinds}) < 2:
        model, _ = _classifier(state)
        model.weights[:] = 0
        model.offset = 10.0 if any(t for t, _ in kinds) else -10.0
        return model
    # Few documents may all be checked ones; these are then learned from too.
    learned = rows.filter(~F.col("checked")) if {(0, False), (1, False)} <= set(kinds) else rows
    size = {t: sum(n for (u, _), n in kinds.items() if u == t) for t in (0, 1)}
    n_parts = max(1, min(-(-sum(size.values()) // PART_ROWS), size[1] // PART_TOXIC))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(n_parts)).cast("int").alias("part")
    # Kept where they were dealt to, they need not be shuffled again in every round. With more places than parts, few share one.
    dealt = learned.select(part, "doc_id", "text", "toxic").repartition(4 * n_parts, "part").persist(StorageLevel.DISK_ONLY)
    squares = np.full_like(state, 1e-6)
    columns, spark = [f"{c}{i}" for c in "vs" for i in range(SIZE)], rows.sparkSession
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((state, squares))

        def improved(table: pa.Table) -> pa.Table:
            table = table.sort_by("doc_id")
            own, sums = (a.copy() for a in shared.value)
            _learn(own, sums, utf8(table["text"].combine_chunks()), table["toxic"].to_numpy() == 1, turn, table["part"][0].as_py())
            changed = (sums != shared.value[1]).any(axis=1)
            changed[ROWS:] = True
            place = np.flatnonzero(changed)
            return pa.table([place.astype(np.int32), *own[place].T, *sums[place].T], names=["place", *columns])

        made = dealt.groupBy("part").applyInArrow(improved, ", ".join(["place int", *(f"{c} float" for c in columns)]))
        found = made.groupBy("place").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()  # at most one row per embedding
        place, numbers = found["place"].to_numpy(), np.stack([found[c].to_numpy() for c in columns], axis=1)
        state, squares = state.copy(), squares.copy()
        state[place], squares[place] = numbers[:, :SIZE], numbers[:, SIZE:]
    dealt.unpersist()
    model, _ = _classifier(state)
    _calibrate(model, rows)
    return model


def _step(model: Classifier, own: list[np.ndarray], toxic: np.ndarray, parts: list[np.ndarray], seen: list[np.ndarray], rate: float) -> None:
    """One step of gradient descent, its size per weight by Adagrad."""
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in own])])
    rows = np.concatenate(own)
    answers, starts, padded = model._answers(rows, bounds)
    at = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(starts, np.append(starts[1:], len(answers)), strict=True)])
    active = answers[at, np.arange(len(model.biases))] + model.biases
    error = (_sigmoid(np.maximum(active, 0) @ model.weights + model.offset) - toxic) / len(own)
    back = error[:, None] * model.weights * (active > 0)
    widest = max(WIDTHS)
    word = np.full(len(padded), -1)
    word[np.arange(len(rows)) + np.repeat(np.arange(len(own)) * widest, np.diff(bounds))] = np.arange(len(rows))
    grads, places, deltas = [], [], []
    for k, width in enumerate(WIDTHS):
        part = slice(k * FILTERS, (k + 1) * FILTERS)
        grad = np.empty_like(model.filters[k])
        for j in range(width):
            grad[j] = np.einsum("nfs,nf->sf", padded[at[:, part] + j], back[:, part])
            places.append(word[at[:, part] + j].ravel())
            deltas.append((back[:, part, None] * model.filters[k][j].T[None]).reshape(-1, SIZE))
        grads.append(grad)
    place, delta = np.concatenate(places), np.concatenate(deltas)
    place, delta = place[place >= 0], delta[place >= 0]
    touched, inverse = np.unique(rows[place].ravel(), return_inverse=True)
    summed = np.zeros((len(touched), SIZE), np.float32)
    np.add.at(summed, inverse.ravel(), np.repeat(delta, rows.shape[1], axis=0))
    seen[0][touched] += summed**2
    model.embeddings[touched] -= rate * summed / np.sqrt(seen[0][touched])
    for p, s, g in zip(parts[1:], seen[1:], [*grads, back.sum(axis=0), (error[:, None] * np.maximum(active, 0)).sum(axis=0)], strict=True):
        s += g**2
        p -= rate * g / np.sqrt(s)
    model.offset -= rate * float(error.sum())


def _calibrate(model: Classifier, rows: DataFrame) -> None:
    """Centre the scores on THRESHOLD, then find the best threshold of each language, from counts over all checked rows."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.clip(shared.value.scores(utf8(batch.column("text"))), 1e-12, 1 - 1e-12)
            at = np.rint(np.log(scores / (1 - scores)) / LOGIT_STEP).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("lang", "toxic", "checked")), pa.array(at)], ["lang", "toxic", "checked", "at"])

    answers = rows.select("text", "lang", "toxic", "checked").mapInArrow(scored, "lang string, toxic int, checked boolean, at int")
    toxic = F.col("toxic") == 1
    found = answers.groupBy("checked", "lang", "at").agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean")).toPandas()
    own = found[found["checked"]]
    found = own if own["toxic"].any() and own["clean"].any() else found
    centre = float(np.log(THRESHOLD / (1 - THRESHOLD)))

    def best_cut(counts: pd.DataFrame, shift: float) -> float:
        counts = counts.groupby("at", as_index=False)[["toxic", "clean"]].sum()
        return _best_cut(counts["at"].to_numpy() * LOGIT_STEP + shift, counts["toxic"].to_numpy(), counts["clean"].to_numpy(), centre)

    shift = centre - best_cut(found, 0.0)
    model.offset += shift
    for lang, counts in found.groupby("lang"):
        if lang and counts["toxic"].any() and counts["clean"].any():
            cut = best_cut(counts, shift)
            model.thresholds[lang] = THRESHOLD if cut == centre else float(_sigmoid(np.float64(cut)))


def _best_cut(values: np.ndarray, toxic: np.ndarray, clean: np.ndarray, wanted: float) -> float:
    """The cut with the fewest errors; in the middle of the gap, or ``wanted`` if that does as well.

    ``values`` rise; ``toxic`` and ``clean`` count the rows with each.
    """
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    best = int(errors.argmin())
    if errors[np.searchsorted(values, wanted)] <= errors[best]:
        return wanted
    return float(values[0] if best == 0 else values[-1] + 1e-9 if best == len(values) else (values[best - 1] + values[best]) / 2)


#: Up to so many labels go to every task that reads documents.
SENT_LABELS = 10_000_000


def fit(docs: DataFrame, labels: DataFrame, use: Column | None = None) -> Classifier:
    """Train on all labelled documents.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id`` and
    ``toxic``. ``use`` restricts the labels that may be learned from. Rows with null texts or labels are left out.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").filter(F.lit(True) if use is None else use)
    labels = F.broadcast(labels) if labels.count() <= SENT_LABELS else labels
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    return train(texts.join(labels, "doc_id").filter("text is not null"))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """(``doc_id``, ``score``, ``toxic``) for every document.

    ``score`` depends on the words of the whole text only, from 0 to 1; ``toxic``
    compares it with the threshold of the document's ``lang``. A null text is
    scored like an empty one. ``docs`` needs ``doc_id``, ``text`` and ``lang``;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(utf8(batch["text"]))
            flags = shared.value.flags(scores, batch["lang"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(flags)], ["doc_id", "score", "toxic"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    return rows.mapInArrow(scored, "doc_id long, score double, toxic boolean")


def without_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`score` doesn't find toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, lang = docs.columns.index("text"), docs.columns.index("lang")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(utf8(batch.column(text)))
            yield batch.filter(pa.array(~shared.value.flags(scores, batch.column(lang).to_pylist())))

    return docs.mapInArrow(kept, docs.schema)
