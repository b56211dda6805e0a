"""Runs of repeated words against a plain search, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from ratingkit.llm import periods


def common(words, i, j):
    k = 0
    while max(i, j) + k < len(words) and words[i + k] == words[j + k]:
        k += 1
    return k


def plain_runs(words, times=4, least=6):
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            k = common(words, i, i + q)
            if k and k + q >= max(least, times * q):
                found.setdefault((i, i + q + k), q)
            i += k + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def made_up(rng):
    n, words = rng.randint(0, 90), "la mi sol ré Mi".split()[: rng.choice([1, 2, 2, 3, 5])]
    row = rng.choices(words, k=n)
    if n > 4 and rng.random() < 0.5:
        a, p = rng.randrange(n), rng.randint(1, n // 4 + 1)
        row = [row[i] if i < a else row[min(n - 1, a + (i - a) % p)] for i in range(n)]
    return row


def test_common_extensions_and_runs():
    rng = random.Random(1)
    for _ in range(500):
        words = [hash(w) % 97 for w in made_up(rng)]
        row = np.array([*words, 97])
        if len(words) > 1:
            i, j = np.array([rng.sample(range(len(words)), 2) for _ in range(30)]).T
            assert periods.Extensions(row).common(i, j).tolist() == [common(row, a, b) for a, b in zip(i, j, strict=True)]
        for times in (2, 4):
            assert [tuple(r) for r in periods.find_runs(row, len(words), times).tolist()] == plain_runs(words, times)


def test_one_endless_run():
    row = np.append(np.arange(300_000) % 5000, 5000)
    assert periods.find_runs(row, 300_000).tolist() == [[0, 300_000, 5000]]


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(periods, "MATCHES", 20)
    rng = random.Random(2)
    texts = [" ".join(made_up(rng)) for _ in range(300)]
    texts += [None, "", " \n\t ", "la", "la la " * 6, " \n ".join(["la mi"] * 30_000), texts[0]]
    rows = [*enumerate(texts), (None, "mi " * 6), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, period int").repartition(3)
    want = []
    for i, text in rows:
        words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 2)]
        gone = {k for a, b, q in runs for k in range(a + q, b)}
        want.append((str(i), len(words), [(a, b - a, q) for a, b, q in runs], " ".join(w for k, w in enumerate(words) if k not in gone)))
    out = periods.repetitions(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in out) == sorted(want)
    assert periods.repetitions(docs.limit(0)).count() == 0
