"""Languages of held-out and of mixed documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ratingkit.llm import languages
from tests.conftest import data_dir


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit(docs, use=~unseen)
    found = languages.detect(docs, model).join(docs.select("doc_id", F.col("lang").alias("given")), "doc_id").filter(unseen)
    right, n = found.agg(F.avg((F.col("lang") == F.col("given")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_mixed_and_odd_texts(spark):
    """Two made-up languages that share some letters."""
    rng = random.Random(3)
    words = {"la": ["lalo", "molo", "rila", "sol", "lori", "mila"], "ke": ["keut", "tuke", "ekut", "teku", "solke", "utek"]}

    def say(lang, n):
        return " ".join(rng.choices(words[lang], k=n))

    learned = [(i, say(lang, 60), lang) for i, lang in enumerate(["la", "ke"] * 20)] + [(90, "zzz", None), (91, None, "la"), (None, "x", "la")]
    model = languages.fit(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    assert model.langs == ["ke", "la"]
    texts = [say("la", 50), f"{say('la', 140)} {say('ke', 60)}", say("ke", 40) + " 12.", None, "", "12 ½ — 😀!", "的", say("la", 200_000), "LALO"]
    docs = spark.createDataFrame([(i, t, "ke", 1) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, lang string, score int")
    out = {r.doc_id: r for r in languages.detect(docs, model).collect()}
    assert [out[i].lang for i in (0, 1, 2, 3, 4, 5, 7, 8, 9)] == ["la", "la", "ke", "und", "und", "und", "la", "la", "la"]
    shares = {x.lang: x.share for x in out[1].languages}
    assert abs(shares["la"] - 0.7) < 0.05 and abs(shares["ke"] - 0.3) < 0.05 and len(out[0].languages) == len(out[2].languages) == 1
    assert out[6].lang in model.langs and all(0 <= r.score <= 1 for r in out.values()) and out[3].score == 0
    assert languages.detect(docs.limit(0), model).count() == 0
    none = languages.fit(docs.limit(0))
    assert {(r.lang, r.score) for r in languages.detect(docs, none).collect()} == {("und", 0)}


def test_shares_maximise_the_likelihood():
    rng = np.random.default_rng(1)
    likely = rng.uniform(0.02, 1, (400, 3))
    likely[:250, 0] += 3
    likely[250:, 1] += 3
    shares, _ = languages.mixture(likely.astype(np.float32), np.array([0]))
    grid = [(a, 1 - a, 0) for a in np.linspace(0.01, 0.99, 99)]
    best = max(np.log(likely @ np.array(g)).sum() for g in grid)
    assert np.log(likely @ shares[0]).sum() > best - 0.05 and np.count_nonzero(shares) == 2
