"""Find licence notices through an index of the rarest words of each and their places."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.groups import utf8
from ratingkit.llm.words import LETTER_OR_DIGIT, Block, blocks, hash_words

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Template:
    """A notice, in lower case without punctuation, and the phrase of it that must be there."""

    label: str
    text: str
    key: str

    def __post_init__(self) -> None:
        if not self.key.split() or f" {self.key} " not in f" {self.text} ":
            raise ValueError(f"the notice for {self.label} lacks its mandatory phrase: {self.key!r}")


TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("mit", "released under the terms of the mit license", "the mit license"),
    Template("mit", "licensed under the mit license", "the mit license"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
    Template("gpl-2", "this program is free software you can redistribute it under the terms of the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3", "this program is free software you can redistribute it under the terms of the gnu general public license version 3", "gnu general public license version 3"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc0", "dedicated to the public domain under cc0 1 0", "public domain under cc0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("proprietary", "copyright all rights reserved", "all rights reserved"),
)


#: Words of its mandatory phrase that a notice is filed under.
FILED_WORDS = 2


class _Index:
    """Templates as numbers of licence words, filed under the words of their mandatory phrases that are rarest in the corpus.

    A posting is a word, a template and the word's place in its phrase.
    """

    def __init__(self, templates: tuple[Template, ...], idf: dict[str, float]):
        words = sorted({w for t in [*PHRASES, *(t.text for t in templates)] for w in t.split()})
        order = np.argsort(hash_words(words))
        self.words = [words[i] for i in order]
        self.hashes = hash_words(self.words)
        number = {w: i for i, w in enumerate(self.words)}
        self.phrases = [(np.array([number[w] for w in p.split()]), label) for p, label in PHRASES.items()]
        self.labels = [t.label for t in templates]
        self.texts = [np.array([number[w] for w in t.text.split()]) for t in templates]
        self.keys = [np.array([number[w] for w in t.key.split()]) for t in templates]
        self.key_at = [f" {t.text} ".split(f" {t.key} ")[0].count(" ") for t in templates]
        postings = []
        for t, key in enumerate(self.keys):
            rarest = sorted(range(len(key)), key=lambda i: -idf.get(self.words[key[i]], 0.0))[:FILED_WORDS]
            postings += [(key[i], t, i) for i in rarest]
        filed, self.posting_template, self.posting_place = np.array(sorted(postings), np.int64).reshape(-1, 3).T
        self.first_posting = np.searchsorted(filed, np.arange(len(self.words) + 1))
        self.n_filed = np.bincount(self.posting_template, minlength=len(templates))

    def numbers(self, block: Block) -> np.ndarray:
        """For each word of a block which licence word it is, or -1."""
        hashes = block.hashes()
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def candidates(self, text: np.ndarray) -> list[tuple[int, int]]:
        """Template and start of its phrase wherever all words that it is filed under stand in their places."""
        at = np.flatnonzero(text >= 0)
        first, n = self.first_posting[text[at]], np.diff(self.first_posting)[text[at]]
        at, first, n = at[n > 0], first[n > 0], n[n > 0]
        posting = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = np.repeat(at, n) - self.posting_place[posting]
        found = self.posting_template[posting[start >= 0]] * len(text) + start[start >= 0]
        found, agreeing = np.unique(found, return_counts=True)
        template, start = np.divmod(found, max(1, len(text)))
        whole = agreeing == self.n_filed[template]
        return list(zip(template[whole].tolist(), start[whole].tolist(), strict=True))

    def notices(self, text: np.ndarray) -> Iterator[tuple[str, int, float]]:
        """Label, place and share of agreeing words of each notice in a text of licence word numbers."""
        for t, at in self.candidates(text):
            template, key = self.texts[t], self.keys[t]
            if not np.array_equal(text[at : at + len(key)], key):
                continue
            begin = at - self.key_at[t]
            low, high = max(0, begin), min(len(text), begin + len(template))
            agreeing = int((text[low:high] == template[low - begin : high - begin]).sum())
            yield self.labels[t], at, agreeing / len(template)


def licence_word_idf(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of every licence word over all documents."""
    index = _Index(templates, {})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(index.words), np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for block in blocks(utf8(batch["text"]), LETTER_OR_DIGIT, lower=True):
                number = index.numbers(block)
                known = np.flatnonzero(number >= 0)
                pairs = np.unique(block.owners()[known] * len(index.words) + number[known])
                total += np.bincount(pairs % len(index.words), minlength=len(index.words))
        yield pa.RecordBatch.from_arrays([pa.array([*index.words, ""]), pa.array(np.append(total, n))], ["word", "n"])

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    found = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    n = found.pop("", 0)
    return {w: float(np.log((n + 1) / (k + 1))) for w, k in found.items()}


def scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licences named in every document.

    A-Z are lower-cased; words are runs of digits, a-z and non-ASCII characters.
    Returns one row per input row: ``doc_id``, ``n_words``; ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` for the places where the words
    of a phrase of ``PHRASES`` follow each other; ``labels``, which adds those of
    notices; ``score``, 1 with a phrase, else the largest share of a notice's
    words found in place; and ``notices`` (``label``, ``word``, ``share``). Labels
    are distinct, sorted and joined by commas. A null text has no words.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.

    A notice is found wherever the mandatory phrase of its template stands.
    Templates are filed under the words of that phrase that are rarest in the corpus. A
    document's words fetch the templates filed under them, and only those whose
    words stand at the right distance are compared, so the work doesn't grow with ``templates``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    idf = licence_word_idf(rows, templates)
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, notices array<struct<label: string, word: int, share: double>>"
    )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(templates, idf)
        for batch in batches:
            out = []
            for block in blocks(utf8(batch["text"]), LETTER_OR_DIGIT, lower=True):
                out += _scanned(index, block)
            columns = [batch["doc_id"], *(pa.array(c) for c in zip(*out, strict=True))]
            if out:
                yield pa.RecordBatch.from_arrays([c.cast(t.type) for c, t in zip(columns, _TYPES, strict=True)], schema=_TYPES)

    return rows.mapInArrow(scanned, schema)


_NOTICE = pa.struct([("label", pa.string()), ("word", pa.int32()), ("share", pa.float64())])
_TYPES = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(_NOTICE))]
)


def _scanned(index: _Index, block: Block) -> list[tuple]:
    number = index.numbers(block)
    out = []
    for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
        text = number[a:b]
        places, base = [], set()
        for phrase, label in index.phrases:
            if len(text) >= len(phrase):
                at = np.flatnonzero(text[: len(text) - len(phrase) + 1] == phrase[0])
                for i, w in enumerate(phrase[1:], 1):
                    at = at[text[at + i] == w]
                if len(at):
                    places.append(at)
                    base.add(label)
        notices = list(index.notices(text))
        found = np.concatenate(places) if places else np.zeros(0, np.int64)
        first, last = (int(found.min()), int(found.max())) if len(found) else (None, None)
        score = 1.0 if len(found) else max((n[2] for n in notices), default=0.0)
        listed = [{"label": n, "word": w, "share": s} for n, w, s in notices]
        labels = ",".join(sorted(base | {n[0] for n in notices}))
        out.append((len(text), len(found), first, last, ",".join(sorted(base)), labels, score, listed))
    return out
