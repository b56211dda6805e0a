"""Similar items and components of taste against NumPy on the filled table."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from ratingkit.operators import products
from ratingkit.operators.products import item_products
from ratingkit.plans import similarity
from ratingkit.plans.data import latest_rating_per_pair
from tests.conftest import data_dir


def filled(rows):
    """Deviations and a mark for each rating, one row per user and one column per item; and the item ids."""
    own = defaultdict(list)
    for user, item, rating in rows:
        own[user].append((item, rating))
    items = sorted({r[1] for r in rows})
    place = {item: k for k, item in enumerate(items)}
    table, rated = np.zeros((2, len(own), len(items)))
    for k, given in enumerate(own.values()):
        mean = sum(r for _, r in given) / len(given)
        for item, rating in given:
            table[k, place[item]], rated[k, place[item]] = rating - mean, 1
    return table, rated, items


@pytest.fixture(scope="module", params=["made up", "odd"])
def ratings(spark, request):
    if request.param == "odd":
        rows = latest_rating_per_pair(spark, data_dir("odd")).select("user_id", "item_id", "rating")
        return rows, [tuple(r) for r in rows.collect()]
    draw = random.Random(2)
    # User 0 rates everything, item 7 always gets a user's mean, users 90 and 91 rate two items that nobody else has.
    rows = [(u, i, draw.randint(1, 10) / 2) for u in range(40) for i in range(30) if i != 7 and (not u or draw.random() < 0.2)]
    rows += [(90, 100, 5.0), (90, 101, 5.0), (90, 102, 1.0), (91, 7, 3.0), (92, 7, 4.0)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double"), rows


def test_products_do_not_depend_on_the_tiles(spark, ratings):
    rows = ratings[0].withColumnRenamed("rating", "value")
    small, large = ({(r.item_id, r.other_id): (r.product, r.n_common) for r in item_products(rows, "value", n).collect()} for n in (40, 2048))
    assert small.keys() == large.keys() and all(abs(small[k][0] - large[k][0]) < 1e-6 and small[k][1] == large[k][1] for k in small)


def test_tiles_of_popular_items_are_shared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(products, "TASK_RATINGS", 100)
    own = [(u, [(0, [1] * 5)]) for u in range(1000)] + [(u, [(b, [1]) for b in range(40)]) for u in range(1000, 1003)]
    own = spark.createDataFrame(own, "user_id long, blocks array<struct<block: int, entries: array<int>>>")
    parts, n_tasks = products.tile_parts(own)
    parts = {(r.low, r.high): r.parts for r in parts.collect()}
    assert len(parts) == 40 * 41 / 2 and n_tasks >= 100
    assert parts.pop((0, 0)) >= 200 and set(parts.values()) == {1}


def test_similar_items(ratings):
    table, rated, items = filled(ratings[1])
    products, common = table.T @ table, rated.T @ rated
    norms = np.sqrt(np.diag(products))
    want = {}
    for i, item in enumerate(items):
        found = []
        for j, other in enumerate(items):
            if i != j and norms[i] * norms[j] > 0 and (s := products[i, j] / (norms[i] * norms[j])) > 1e-9:
                found.append((-round(s, 8), other, int(common[i, j])))
        want |= {(item, rank): (o, n, -s) for rank, (s, o, n) in enumerate(sorted(found)[:10], start=1)}
    out = {(r.item_id, r["rank"]): (r.similar_id, r.n_common, r.similarity) for r in similarity.similarities(ratings[0]).collect()}
    assert {k: v[:2] for k, v in out.items()} == {k: v[:2] for k, v in want.items()}
    assert all(abs(out[k][2] - want[k][2]) < 1e-7 for k in want)


def test_components(ratings):
    table, _, items = filled(ratings[1])
    covariance = np.cov(table.T)
    out = similarity.taste_components(ratings[0]).toPandas()
    loadings = out.pivot(index="item_id", columns="component", values="loading").loc[items].to_numpy()
    variances = out.groupby("component").variance.first().to_numpy()
    assert variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:10], rel=0.01)
    assert np.abs(loadings.T @ loadings - np.eye(10)).max() < 1e-6
    assert np.diag(loadings.T @ covariance @ loadings) == pytest.approx(variances, rel=1e-6)


def test_few_ratings(spark):
    """One user, fewer items than components, and no ratings at all."""
    rows = spark.createDataFrame([(1, 1, 3.0), (1, 2, 5.0), (1, 3, 1.0)], "user_id long, item_id long, rating double")
    out = similarity.taste_components(rows).collect()
    assert len(out) == 9 and all(r.variance == pytest.approx(0) for r in out)
    assert similarity.similarities(rows.filter("item_id < 3")).count() == 0
    assert similarity.similarities(rows.limit(0)).count() == similarity.taste_components(rows.limit(0)).count() == 0
