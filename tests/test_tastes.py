"""Inner product search against a plain one, and recommendations by taste against their definition."""

from __future__ import annotations

import numpy as np
import pytest

from ratingkit.operators.inner_products import best_products
from ratingkit.plans import tastes
from ratingkit.plans.data import catalog_upsert, latest_rating_per_pair
from tests.conftest import data_dir


@pytest.mark.parametrize("block_items", [10_000, 700])
def test_search_matches_a_plain_one(spark, block_items):
    draw = np.random.default_rng(5)
    n, k = 2000, 10
    vectors = draw.normal(0, 0.3, (n, 4)) * draw.pareto(2, (n, 1))
    offsets = draw.normal(3, 0.5, n)
    vectors[1500:1530], offsets[1500:1530] = vectors[7], offsets[7]  # ties
    queries = draw.normal(0, 0.5, (50, 4))
    queries[0] = 0  # only offsets count
    excluded = [draw.choice(n, draw.integers(1, 500), replace=False).tolist() for _ in queries]
    excluded[1], excluded[2], excluded[3] = list(range(n)), list(range(5, n)), None
    items = spark.createDataFrame([(i, float(o), v.tolist()) for i, (o, v) in enumerate(zip(offsets, vectors, strict=True))], "item_id long, offset double, vector array<double>")
    rows = spark.createDataFrame([(q, v.tolist(), e) for q, (v, e) in enumerate(zip(queries, excluded, strict=True))], "q long, vector array<double>, excluded array<long>")
    got = {r.q: r for r in best_products(rows, "q", items, k, block_items).collect()}
    scores = offsets + queries @ vectors.T
    for q, own in enumerate(excluded):
        want = sorted(set(range(n)) - set(own or ()), key=lambda i: (-round(scores[q, i], 8), i))[:k]
        assert [b.item_id for b in got[q].best] == want
        assert np.allclose([b.score for b in got[q].best], scores[q, want])
    assert np.mean([r.n_compared for r in got.values()]) < 0.7 * n


def test_search_without_items_or_queries(spark):
    items = spark.createDataFrame([(1, 0.5, [1.0])], "item_id long, offset double, vector array<double>")
    rows = spark.createDataFrame([(1, [2.0], None)], "q long, vector array<double>, excluded array<long>")
    assert [list(r.best) for r in best_products(rows, "q", items.limit(0)).collect()] == [[]]
    assert best_products(rows.limit(0), "q", items).collect() == []
    assert [(b.item_id, b.score) for r in best_products(rows, "q", items).collect() for b in r.best] == [(1, 2.5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations_equal_a_plain_search(spark, folder):
    root = data_dir(folder)
    got = tastes.recommend_by_taste(spark, root).toPandas().sort_values(["user_id", "rank"])
    current = latest_rating_per_pair(spark, root).toPandas()
    items, users = (t.toPandas() for t in tastes.taste_model(spark, root))
    assert set(users.user_id) == set(current.user_id)
    assert set(items.item_id) == set(current.item_id) & {r.item_id for r in catalog_upsert(spark, root).collect()}

    baseline = users.offset.to_numpy()[:, None] + items.offset.to_numpy()
    scores = baseline + np.stack(users.vector) @ np.stack(items.vector).T
    row, column = ({k: i for i, k in enumerate(keys)} for keys in (users.user_id, items.item_id))
    known = current[current.item_id.isin(items.item_id)]
    at = known.user_id.map(row).to_numpy(), known.item_id.map(column).to_numpy()
    assert np.mean((known.rating - scores[at]) ** 2) < np.mean((known.rating - baseline[at]) ** 2)

    scores[at] = -np.inf
    at = got.user_id.map(row).to_numpy(), got.item_id.map(column).to_numpy()
    assert np.allclose(got.prediction, scores[at]) and np.allclose(got.baseline, baseline[at])
    assert len(got) == np.minimum(np.isfinite(scores).sum(axis=1), 10).sum()
    best = -np.sort(-scores, axis=1)
    assert np.allclose(got.prediction, best[at[0], got["rank"] - 1])


def test_lists_are_written_once_per_user(spark, monkeypatch):
    written, cached_table = {}, tastes.cached_table

    def recorded(spark, key, build, name, *rest):
        written[name] = cached_table(spark, key, build, name, *rest)
        return written[name]

    monkeypatch.setattr(tastes, "cached_table", recorded)
    got = tastes.recommend_by_taste(spark, data_dir("sf0.001"))
    assert written["taste_recommendations"].count() == got.select("user_id").distinct().count() < got.count()
