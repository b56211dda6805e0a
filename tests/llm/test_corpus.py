"""Each corpus operator against a plain version of itself, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from ratingkit.llm import bpe, decontamination, licenses, pii, sharding, simhash, substrings, toxicity, urls, vectors
from ratingkit.llm.components import connected_components
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, grp string, bucket int, fingerprint string, node int"
SPACE = re.compile("[\x20\x09-\x0d]+")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Copies, shared passages, nulls, repeated rows, empty, blank and very long texts; the words mean nothing."""
    rng = random.Random(5)
    words = ["la", "le", "Mi", "mi", "sol", "ré", "don't", "12", "fa,", "x", "的", "😀"]
    passage = [" ".join(rng.choices(words, k=40)) for _ in range(4)]
    texts = [" ".join([*rng.choices(words, k=rng.randint(0, 60)), rng.choice(passage), *rng.choices(words, k=9)]) for _ in range(60)]
    texts += texts[:20] + [None, None, "", " \n\t ", "word", "two words", "\x1f\x85 a\u2003b", " ".join(rng.choices(words, k=70_000))]
    out = [(i, t) for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[5]), (7, "the same id, another text")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "en", "s", "g", 1, "f", 2) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_pseudonyms_of_a_text_are_those_of_its_parts():
    # All values are made up for the test.
    draw, key = random.Random(8), b"k" * 32
    kinds = [
        lambda n: f"u{n}@example.com",
        lambda n: f"{n:09}@example.com",
        lambda n: (d := f"4{n:014}") + str(-pii.luhn(d + "0") % 10),
        lambda n: f"{1900 + n % 200}-{n % 12 + 1:02}-{n % 28 + 1:02}",
        lambda n: f"212-555-{n % 10_000:04}",
        lambda n: f"10.0.{n % 256}.{n % 199}",
        lambda n: f"la{n}",
    ]
    parts = [draw.choice(kinds)(draw.randrange(10**9)) for _ in range(20_000)]
    alone = [pii.pseudonyms(p, key) for p in parts]
    text, spans = pii.pseudonyms(", ".join(parts), key)
    assert text == ", ".join(t for t, _ in alone)
    assert [k for k, *_ in spans] == [k for _, own in alone for k, *_ in own]


def test_pseudonyms_keep_format_and_links(spark, docs, nothing):
    key = b"k" * 32
    for size in (1, 2, 37, 1000):
        assert sorted(pii.permute(i, size, key) for i in range(size)) == list(range(size))
    valid = ["4539 1488 0343 6467", "DE89 3704 0044 0532 0130 00", "2024-02-29", "31.12.1999", "10.0.0.255", "123-45-6789", "a.b@example.com", "+1 (212) 555-0100"]
    for value in valid:
        text = f"la {value}, mi {value}."
        new, spans = pii.pseudonyms(text, key)
        first, second = (new[a:b] for _, a, b in spans)
        assert first == second != value and len(new) == len(text)
        assert re.sub("[0-9a-zA-Z]", "x", new) == re.sub("[0-9a-zA-Z]", "x", text)
        assert len(pii.pseudonyms(new, key)[1]) == 2  # still valid
    for other in ("4539 1488 0343 6468", "2023-02-29", "999.1.1.1", "v1.2.3.4.5", "666-12-1234"):
        assert pii.pseudonyms(f"la {other}", key) == (f"la {other}", [])
    # Made-up lines in which other numbers and capitals stand right beside a value.
    for value, line in ((valid[0], "la {} 123"), (valid[0], "2019 {} 12/25"), (valid[1], "{} MADE IN"), ("212-555-0100", "9999 {} 12"),
                        *(("212-555-0100", "la {} " + "123456789"[:n]) for n in range(3, 10))):
        (_, a, b), = pii.pseudonyms(line.format(value), key)[1]
        assert line.format(value)[a:b] == value
    assert Counter(r.text for r in pii.pseudonymise(docs, "k").collect()) == Counter(r.text for r in docs.collect())
    assert pii.with_pseudonyms(docs, "k").columns == docs.columns and pii.pseudonymise(nothing, "k").count() == 0


def test_best_fit_chooses_the_tightest_bin():
    rng = random.Random(1)
    sizes, room, want = [rng.randint(1, 60) for _ in range(300)], [], {}
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fits = [(r, b) for b, r in enumerate(room) if r >= sizes[i]]
        if not fits:
            room.append(100)
        want[i] = min(fits)[1] if fits else len(room) - 1
        room[want[i]] -= sizes[i]
    assert sharding.best_fit(sizes, 100) == [want[i] for i in range(300)]


def test_shards_are_even_and_keep_copies_together(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 10)
    short = docs.filter("text is null or length(text) < 10000")
    for packed in (sharding.pack(short, shards=4), sharding.pack(short, capacity=3000, shards_per_lot=2)):
        out = packed.collect()
        assert len(out) == short.count()
        sizes, slots, shards = Counter(), defaultdict(list), defaultdict(set)
        for r in out:
            sizes[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
            shards[r["size"], r.text_crc32].add(r.shard)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(s) == 1 for s in shards.values()) and sorted(slots) == list(range(len(slots)))
    even = Counter()
    for r in sharding.pack(short, shards=4).collect():
        even[r.shard] += r["size"]
    assert max(even.values()) - min(even.values()) < 0.1 * max(even.values())
    assert sharding.pack(nothing, shards=4).count() == 0


@pytest.mark.parametrize("window", [1, 13, 30])
def test_passages_of_earlier_documents_go(docs, rows, nothing, window):
    split = [(-1 if i is None else i, [w for w in SPACE.split(t or "") if w]) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            seen = tuple(words[k : k + window])
            first[seen] = min(first.get(seen, i), i)
    want = Counter()
    for i, words in split:
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - window + 1):
            gone[k : k + window] |= first[tuple(words[k : k + window])] < i
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want[None if i < 0 else i, len(words), int(gone.sum()), sha(kept.encode()), kept] += 1
    out = substrings.remove_repeated_passages(docs, window)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in out.collect()) == want
    assert substrings.remove_repeated_passages(nothing, window).count() == 0


def test_toxicity_holds_on_unseen_documents(spark, docs, nothing):
    root = data_dir("sf0.1")
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels")]
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(*tables, use=~unseen)
    scored = toxicity.score(tables[0].filter(unseen), model).join(tables[1], "doc_id")
    found = Counter((r["toxic"], r.predicted) for r in scored.select(tables[1]["toxic"], (F.col("score") >= 0.7).cast("int").alias("predicted")).collect())
    assert found[1, 1] > 0.9 * (found[1, 0] + found[1, 1]) and found[0, 1] < 0.02 * found[0, 0]
    assert toxicity.score(docs, model).filter("score between 0 and 1").count() == docs.count()
    assert toxicity.score(nothing, model).count() == 0 and toxicity.without_toxic(docs, model).columns == docs.columns


def test_toxicity_is_learned_from_every_label(spark):
    # Made-up words; the second toxic one stands in those documents only whose ids have the greatest hashes.
    ids = spark.range(8400).withColumn("toxic", (F.col("id") % 2).cast("int"))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id")))
    word = F.when(F.col("toxic") == 0, "plain").when(place <= 4000, "blorf").otherwise("glark")
    rows = ids.select(F.col("id").alias("doc_id"), "toxic", F.concat(F.lit("some words and "), word, F.lit(" here")).alias("text"), F.lit("en").alias("lang")).cache()
    model = toxicity.fit(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    blorf, glark, plain, other = model.scores([b"so blorf here", b"so glark here", b"so plain here", b"so unknown here"])
    assert min(blorf, glark) >= toxicity.THRESHOLD > max(plain, other)


def test_licences_by_phrase_and_notice(spark, nothing):
    # Made-up notices.
    texts = ["la Under THE mit-license, mi", "Apache License, Version 2.0", "This is CC BY-NC 4.0; under the MIT license", "under the gnu mit license",
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "GNU General Public License, version 3.", None, "", "é" * 50_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    out = {r.doc_id: r for r in licenses.scan(docs).collect()}
    assert [(out[i].n_base, out[i].first_word, out[i].last_word, out[i].base_labels) for i in range(4)] == [
        (1, 1, 1, "mit"), (1, 0, 0, "apache-2"), (2, 2, 7, "cc-by-nc,mit"), (0, None, None, "")]
    assert [out[i].labels for i in (3, 4, 5, 6, 7, 8)] == ["", "mit", "gpl-3", "", "", ""]
    assert [out[i].n_words for i in (6, 7, 8)] == [0, 0, 1] and 0 < out[4].score < 1
    assert licenses.scan(nothing).count() == 0


def test_licence_index_finds_what_a_plain_scan_finds(spark):
    draw, words = random.Random(4), ["la", "le", "mi", "sol", "fa"]
    templates = []
    for i in range(300):
        text = draw.choices(words, k=draw.randint(3, 12))
        start = draw.randrange(len(text) - 2)
        templates.append(licenses.Template(f"l{i}", " ".join(text), " ".join(text[start : start + draw.randint(1, 5)])))
    texts = [" ".join(draw.choices([*words, "x"], k=draw.randint(0, 60))) for _ in range(40)]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tuple(templates)).collect()
    for r in found:
        own = texts[r.doc_id].split()
        want = {(t.label, i) for t in templates for i in range(len(own)) if own[i : i + len(t.key.split())] == t.key.split()}
        assert {(n.label, n.word) for n in r.notices} == want and len(r.notices) == len(want)
    with pytest.raises(ValueError):
        licenses.Template("l", "la le mi", "le la")


def test_every_notice_of_a_document_is_found(spark):
    # Made-up files: several notices each, and one notice among all other licence words.
    notices = {t.label: t.text for t in licenses.TEMPLATES}
    words = sorted({w for t in licenses.TEMPLATES for w in t.text.split()})
    texts = [f"{notices['mit']}. All rights reserved.", f"{licenses.TEMPLATES[0].text}. {notices['bsd']}. All rights reserved.", " la ".join([*words, notices["bsd"]]), " la ".join(notices.values())]
    others = [(i, "la mi") for i in range(10, 20)]
    docs = spark.createDataFrame([*enumerate(texts), *others], "doc_id long, text string")
    out = {r.doc_id: r.labels for r in licenses.scan(docs).collect()}
    assert [out[i] for i in range(4)] == ["mit,proprietary", "bsd,mit,proprietary", "bsd", ",".join(sorted(notices))]


def components(n, pairs):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (300, 299)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    want = components(301, chain)
    assert out == {i: want[i] for pair in chain for i in pair if any(i in p and p[0] != p[1] for p in chain)}


@pytest.mark.parametrize("tile_rows", [2048, 7])
def test_simhash_groups(docs, rows, nothing, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)

    def fingerprint(text):
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        ones = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for b in range(64) if h >> b & 1)
        return sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))

    prints = [fingerprint(t) for _, t in rows]
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    label, least = components(len(rows), pairs), {}
    for (i, _), c in zip(rows, label, strict=True):
        least[c] = min([x for x in (i, least.get(c)) if x is not None], default=None)
    want = Counter((i, p, least[c]) for (i, _), p, c in zip(rows, prints, label, strict=True))
    out = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in out) == want
    assert simhash.near_duplicates(nothing).count() == 0


def test_edited_test_items_are_found(spark, nothing):
    rng = random.Random(2)

    def distance(item, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return min(row)

    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=k)) for k in (rng.randint(1, 9), rng.randint(0, 14)))
        assert decontamination.edit_distance(item, text)[0] == distance(item, text)
    item = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20))
    edited = list(item)
    for i in rng.sample(range(len(item)), 5):
        edited[i] = "z"
    far = list(item)
    for i in range(0, len(item), 8):
        far[i] = "z"
    # Repetitive texts, in which pieces also stand where the item does not.
    for _ in range(3000):
        short, text = ("".join(rng.choices("ab", k=k)) for k in (rng.randint(8, 14), rng.randint(5, 40)))
        least = decontamination.edit_distance(short, text)[0]
        assert [m[1] for m in decontamination.matches(text, ((1, short),), 0.2)] == [least] * (least <= int(0.2 * len(short)))
    texts = [f"la {item.upper()} mi", f"la {''.join(edited)} mi", f"la {''.join(far)} mi", None, "", "la " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "la"), (None, item + " sol")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(docs, items).collect()}
    assert {d: e for (d, i), e in found.items() if i == 3} == dict.fromkeys((0, 1, 2, 5), 0)  # the short item, as a word
    found = {k: e for k, e in found.items() if k[1] != 3}
    assert found[0, 1] == 0 and found[1, 1] == distance(item, "".join(edited)) and {d for d, _ in found} == {0, 1}
    assert decontamination.without_items(docs, items.filter("text != 'la'")).count() == 4
    assert decontamination.without_items(docs, items).count() == 2
    assert decontamination.contaminated(docs, items.limit(0)).count() == decontamination.contaminated(nothing, items).count() == 0


def test_items_in_several_blocks_are_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    texts = [" ".join(random.Random(i).choices(["la", "le", "mi", "sol", "fa", "do"], k=30)) for i in range(12)]
    items = spark.createDataFrame(list(enumerate(texts[:8])), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()) == [(i, i) for i in range(8)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [8, 9, 10, 11]


def test_short_test_items_are_found_as_whole_words():
    # Made-up questions.
    items = ((1, "what is 2 + 2?"), (2, "name a sol"))
    for text, want in (
        ("la what is 2 + 2? 4", [(1, 0, 17)]), ("(name a sol)", [(2, 0, 11)]), ("name a solo, name a sol", [(2, 0, 23)]),
        ("rename a sol", []), ("name a solo", []), ("what is 2 + 3?", []),
    ):
        assert list(decontamination.matches(text, items, 0.1, min_chars=40)) == want


URL_SQL = """
WITH parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', ['host', 'path']) AS p FROM pages),
places AS (SELECT page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, p.path AS path FROM parts),
rules(host, path, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT p.page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule, arg_max(r.verdict, length(r.host || r.path)) AS verdict
FROM places p LEFT JOIN rules r ON ('.' || p.host) LIKE ('%.' || r.host) AND starts_with(p.path, r.path) GROUP BY ALL"""


def test_url_rules(spark, nothing):
    given = ["http://a.Example.NET/en/1", "http://example.net/EN/", "https://net/", "https://anet/x", "http://b.org/fr/x?y", "http://example.com/de", None, "", "no url",
             "x://y://net/", "http://net?/", "http://example.com/de/#a", "http://spam-farm.example.org/en/", "http://x.net/\n/a", "http://net/" + "a" * 50_000]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate([*given, given[0]])], "page_id long, url string, rule string")
    con = duckdb.connect()
    con.register("pages", pages.toPandas())
    want = {r[0]: r[1:] for r in con.execute(URL_SQL).fetchall()}
    out = {r.page_id: r for r in urls.judge(pages).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in out.items()} == {i: w[:3] for i, w in want.items()}
    assert all(out[i].verdict == (w[3] or ("block" if i == 12 else "allow")) for i, w in want.items())
    assert urls.judge(pages.limit(0)).count() == 0


def test_every_url_pattern_blocks(spark):
    blocked = [f"http://{a}{word}{b}example.org/la" for word in ("ad", "ads", "adserver", "doubleclick", "spam", "casino", "porn") for a in ("", "m.") for b in (".", "-mi.")]
    blocked += ["http://example.org/wp-login.php", "http://example.org/cgi-bin/la"]
    allowed = ["http://adsorb.example.org/", "http://example.org/ads.html", "http://read.example.org/ad-la"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    out = {r.page_id: r.verdict for r in urls.judge(pages).collect()}
    assert [out[i] for i in range(len(out))] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_tokens_are_those_of_the_tokenizer(docs, rows, nothing):
    encode = bpe.tokenizer(bpe.read_ranks(bpe.default_ranks())).encode_ordinary
    want = Counter()
    for i, t in rows:
        ids = encode(t or "")
        want[i, len(ids), sha(" ".join(map(str, ids)).encode()), sha((t or "").encode()), tuple(ids)] += 1
    out = bpe.encode_and_decode(docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256, tuple(r.ids)) for r in out) == want
    assert bpe.encode_and_decode(nothing).count() == 0


def test_texts_of_one_endless_pretoken_are_encoded(spark):
    texts = [" " * 2_000_000, "a" * 2_000_000, "la " + " " * 2_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stage = dict(corpus_pipeline.STAGES)["encoding"]
    assert stage(spark, docs, "").filter("n_tokens = size(ids) and n_tokens > 0").count() == 3
    decoded = {r.doc_id: r.decoded_sha256 for r in bpe.encode_and_decode(docs, with_ids=False).collect()}
    assert decoded == {i: sha(t.encode()) for i, t in enumerate(texts)}


@pytest.mark.parametrize(("noise", "tile_rows"), [(0.1, 2048), (0.4, 2048), (0.1, 50)])
def test_vector_links(spark, monkeypatch, noise, tile_rows):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((400, 64))
    made = np.vstack([base, base[:150] + noise * rng.standard_normal((150, 64)), base[:50], base[:1] + 0.1 * rng.standard_normal((150, 64))])
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] * 64, [], [1.0, 2.0], [2.0, 4.0]]
    table = [(i, v, "l") for i, v in enumerate([*made.tolist(), *odd])]
    out = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, node string")).collect()}
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    found = np.array([out[i].n_links for i in range(len(made))])
    assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.9 * links.sum()
    if noise == 0.1:
        pairs = list(zip(*np.nonzero(links), strict=True))
        assert [out[i].component_id for i in range(len(made))] == components(len(made), pairs)
    assert [out[len(made) + i].n_links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert all(r.kept == (i == r.component_id) for i, r in out.items())


def test_vector_links_just_above_the_least_cosine(spark):
    rng = np.random.default_rng(4)
    base, away = rng.standard_normal((2, 2000, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    away -= (away * base).sum(axis=1)[:, None] * base
    away /= np.linalg.norm(away, axis=1)[:, None]
    cosine = rng.uniform(0.9001, 0.93, (2000, 1))
    made = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * away])
    table = spark.createDataFrame(list(enumerate(made.tolist())), "vec_id long, embedding array<double>")
    found = vectors.near_duplicate_vectors(table).filter("n_links > 0").count()
    assert found >= 0.97 * len(made), found


def test_vectors_of_lengths_without_a_learned_rotation_link(spark):
    rng = np.random.default_rng(5)
    base = [rng.standard_normal(n) for n in range(40, 60)]
    table = [(i, 1, (v + 0.05 * rng.standard_normal(len(v))).tolist()) for i, v in enumerate([*base, *base])]
    distinct = spark.createDataFrame(table, "node long, copies long, embedding array<double>").repartition(8)
    assert vectors._compared(distinct, {}, 0.9, 16).select("node").distinct().count() == len(table)


def test_pipeline_keeps_columns_and_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, root).filter("n_tokens = size(ids)").count() > 0
