"""Laws the jobs must keep, checked against brute-force computations."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.operators import splits as split_steps
from ratingkit.operators.histogram import histogram
from ratingkit.operators.loess import loess_curve
from ratingkit.operators.ranking import sample_keys
from ratingkit.operators.splits import BandEdges, exact_edges, quantile_edges, stratified_holdout
from ratingkit.plans import data, profiling, splits
from tests.conftest import data_dir

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def split(spark):
    return splits.three_way_split(spark, data_dir(ROOT)).cache()


def test_split_keeps_every_row_once(spark, split):
    enriched = data.enriched_ratings(spark, data_dir(ROOT))
    assert split.count() == enriched.count()
    assert split.select("rating_id").distinct().count() == split.count()
    assert set(r[0] for r in split.select("split").distinct().collect()) == {"train", "test", "validation"}


def test_holdout_keys_are_seen(split):
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    dev = split.where(F.col("split") != "validation")
    val = split.where(F.col("split") == "validation")
    for key in ("user_id", "item_id"):
        assert test.join(train, key, "left_anti").count() == 0
        assert val.join(dev, key, "left_anti").count() == 0


def test_split_writes_less_on_the_way_than_at_the_end(spark, monkeypatch):
    on_the_way = []

    def kept(df, name, *more):
        path = workspace.write_table(df, name, *more)
        on_the_way.append(path)
        return spark.read.parquet(path)

    for module in (splits, split_steps):
        monkeypatch.setattr(module, "materialize", kept, raising=False)
    view = data.rating_view(spark, data_dir(ROOT))
    result = workspace.write_table(splits.build_three_way_split(view), "measured_split")
    sizes = [sum(f.stat().st_size for f in Path(p.removeprefix("file:")).rglob("*.parquet")) for p in (*on_the_way, result)]
    assert 0 < sum(sizes[:-1]) < sizes[-1]


def test_rating_tables_hold_no_column_that_follows_from_others(spark):
    for table in (data.rating_view(spark, data_dir(ROOT)), splits.split_table(spark, data_dir(ROOT))):
        assert {"rating_id", "day"} <= set(table.columns)
        assert not {"rating_id", "day"} & set(spark.read.parquet(table.inputFiles()[0]).columns)


def test_holdout_quota_is_exact_per_band(spark):
    enriched = data.enriched_ratings(spark, data_dir(ROOT))
    held = stratified_holdout(enriched, 0.1, "outer")
    stats = held.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.count_if("held_out").alias("h")).collect()
    for r in stats:
        assert r["h"] == math.ceil(r["n"] / 10)


def test_holdout_ignores_partitioning(spark):
    enriched = data.enriched_ratings(spark, data_dir("sf0.001"))
    a = stratified_holdout(enriched, 0.2, "salt")
    b = stratified_holdout(enriched.repartition(13, "user_id"), 0.2, "salt")
    def ids(df):
        return {r[0] for r in df.where("held_out").select("rating_id").collect()}

    assert ids(a) == ids(b)


def test_holdout_matches_a_pandas_ranking(spark):
    enriched = data.enriched_ratings(spark, data_dir("sf0.001"))
    got = {r[0] for r in stratified_holdout(enriched, 0.1, "outer").where("held_out").select("rating_id").collect()}
    import hashlib

    pdf = enriched.select("rating_id", "rating").toPandas()
    qs = np.quantile(pdf["rating"].to_numpy(), [0, 0.25, 0.5, 0.75, 1])
    edges = sorted(set(qs.tolist()))[1:-1]
    pdf["band"] = sum((pdf["rating"] > e).astype(int) for e in edges)
    pdf["h"] = [hashlib.md5(f"outer:{x}".encode()).hexdigest() for x in pdf["rating_id"]]
    want = set()
    for _, g in pdf.groupby("band"):
        g = g.sort_values(["h", "rating_id"])
        want |= set(g["rating_id"].head(math.ceil(len(g) / 10)))
    assert got == want


def test_approx_edges_are_close_in_rank(spark):
    root = data_dir(ROOT)
    enriched = data.enriched_ratings(spark, root)
    exact = quantile_edges(enriched)
    approx = quantile_edges(enriched, approx_accuracy=1000)
    ratings = np.sort(enriched.select("rating").toPandas()["rating"].to_numpy())
    n = len(ratings)
    for q, e in zip([0, 0.25, 0.5, 0.75, 1], approx.quantiles, strict=True):
        lo, hi = np.searchsorted(ratings, e, "left"), np.searchsorted(ratings, e, "right")
        target = q * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert len(exact.interior) <= 3
    out = splits.stratified_split_approx(spark, root)
    assert out.count() == n
    assert splits.approx_split_edges(spark, root).count() == len(approx.interior)


def _brute_histogram(x: np.ndarray, bins: int):
    lo, hi = x.min(), x.max()
    if hi == lo:
        return {0: len(x)}
    w = (hi - lo) / (bins - 1)
    k = np.ceil(np.round(x / w - 0.5, 9)).astype(int)
    out = {b: 0 for b in range(k.min(), k.max() + 1)}
    for v in k:
        out[int(v)] += 1
    return out


@pytest.mark.parametrize("bins", [2, 10, 30])
def test_histogram_matches_numpy(spark, bins):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.lognormal(1.0, 1.2, 500), [0.0, 0.0, 3.0]])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    got = {r["bin"]: r["n"] for r in histogram(df, "x", bins).collect()}
    assert got == _brute_histogram(x, bins)
    assert sum(got.values()) == len(x)


def test_histogram_of_equal_values(spark):
    df = spark.createDataFrame([(2.5,), (2.5,)], "x double")
    rows = histogram(df, "x", 30).collect()
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in rows] == [(0, 2.5, 2.5, 2)]
    empty = spark.createDataFrame([], "x double")
    assert histogram(empty, "x", 30).count() == 0


def _brute_loess(t, y, x0, span=0.75):
    q = int(span * len(t))
    d = np.abs(t - x0)
    h = np.sort(d)[q - 1]
    u = (t - x0) / h
    w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
    X = np.vstack([np.ones_like(u), u, u**2]).T
    beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y))
    return beta[0]


def test_loess_matches_numpy_and_reproduces_a_quadratic(spark):
    rng = np.random.default_rng(3)
    t = np.arange(200, dtype=float)
    y = 3.5 + 0.01 * t - 0.00004 * t**2 + rng.normal(0, 0.1, len(t))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(t, y, strict=True)], "t double, y double")
    rows = loess_curve(df, "t", "y", n_eval=12).orderBy("idx").collect()
    assert len(rows) == 12
    for r in rows:
        assert r["fit"] == pytest.approx(_brute_loess(t, y, r["x"]), abs=1e-9)
        assert r["lo"] <= r["fit"] <= r["hi"]
    exact = 1.0 + 0.5 * t - 0.01 * t**2
    df2 = spark.createDataFrame([(float(a), float(b)) for a, b in zip(t, exact, strict=True)], "t double, y double")
    for r in loess_curve(df2, "t", "y", n_eval=5).collect():
        assert r["fit"] == pytest.approx(1.0 + 0.5 * r["x"] - 0.01 * r["x"] ** 2, abs=1e-6)


def test_trend_has_eighty_points(spark):
    rows = profiling.rating_trend_loess(spark, data_dir("sf0.001")).collect()
    assert sorted(r["idx"] for r in rows) == list(range(80))


def test_sample_keys_is_seeded_and_exact(spark):
    dev = splits.dev_rows(spark, data_dir(ROOT))
    a = {r[0] for r in sample_keys(dev, "user_id", 100, "s").collect()}
    b = {r[0] for r in sample_keys(dev.repartition(7), "user_id", 100, "s").collect()}
    assert a == b and len(a) == 100
    assert dev.select("user_id").distinct().join(
        sample_keys(dev, "user_id", 100, "s"), "user_id", "left_semi"
    ).count() == 100


def test_sparsity_grid(spark):
    root = data_dir(ROOT)
    grid = profiling.sparsity_sample(spark, root)
    users = grid.select("user_id").distinct().count()
    items = grid.select("item_id").distinct().count()
    assert grid.count() == users * items and users == 100
    dev = splits.dev_rows(spark, root).select("user_id", "item_id").distinct()
    rated = grid.where("rated").join(dev, ["user_id", "item_id"], "left_anti").count()
    assert rated == 0
    missed = grid.where(~F.col("rated")).join(dev, ["user_id", "item_id"], "left_semi").count()
    assert missed == 0
    sampled_users = grid.select("user_id").distinct()
    their_items = dev.join(sampled_users, "user_id", "left_semi").select("item_id").distinct()
    assert grid.select("item_id").distinct().join(their_items, "item_id", "left_anti").count() == 0
    wide = profiling.pivot_matrix(spark, root)
    assert wide.count() == items and len(wide.columns) == users + 1
    cells = {(r["user_id"], r["item_id"]): r["rated"] for r in grid.collect()}
    for row in wide.collect():
        for col in wide.columns[1:]:
            user = int(col.removeprefix("user_"))
            assert (row[col] == 1) == cells[(user, row["item_id"])]


def test_shrinkage_never_grows(spark):
    df = profiling.item_rating_stats(spark, data_dir(ROOT))
    assert df.count() > 0
    from ratingkit.plans.rankings import shrinkage_comparison

    bad = shrinkage_comparison(spark, data_dir(ROOT)).where(F.abs("regularized") > F.abs("original") + 1e-15)
    assert bad.count() == 0


def test_rating_log_append_is_idempotent(spark):
    root = data_dir("sf0.001")
    view = data.rating_view(spark, root)
    lines = data.ingest_rating_lines(spark, root)
    once = data.append_rating_log(view, lines)
    twice = data.append_rating_log(once, lines)
    assert once.count() == twice.count()


def _effect_rows(fit, column, lam):
    b = fit.table(column, fit.lams.index(lam)).select(column, "n", "b")
    return {tuple(r[:2]): r["b"] for r in b.collect()}


def test_shared_fits_equal_fresh_fits(spark):
    from ratingkit.operators.effects import FOUR_EFFECTS, ITEM_USER, fit_effects, shared_fit

    rows = [
        # user, item, rating, day, genres; a null genre string and a one-row item on purpose
        (1, 10, 4.0, "2001-01-01", "Drama"),
        (1, 11, 3.5, "2001-01-02", "Comedy|Drama"),
        (2, 10, 5.0, "2001-01-01", "Drama"),
        (2, 12, 1.0, "2001-01-03", None),
        (3, 11, 2.5, "2001-01-02", "Comedy|Drama"),
        (3, 10, 4.5, "2001-01-03", "Drama"),
        (4, 13, 3.0, "2001-01-03", None),
    ]
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double, day string, genres string")
    train = train.withColumn("day", F.to_date("day"))
    grid = (0.0, 1.0, 3.0)
    scope = ("test", id(train))

    def build(effects, lams):
        return lambda prefit: fit_effects(train, effects, lams, name="shared", prefit=prefit)

    shared_fit(scope, ITEM_USER, grid, build(ITEM_USER, grid))
    started = shared_fit(scope, FOUR_EFFECTS, grid, build(FOUR_EFFECTS, grid))
    projected = shared_fit(scope, FOUR_EFFECTS, (3.0,), build(FOUR_EFFECTS, (3.0,)))
    fresh = fit_effects(train, FOUR_EFFECTS, grid, name="fresh")
    for e in FOUR_EFFECTS:
        for lam in grid:
            want = _effect_rows(fresh, e.column, lam)
            got = _effect_rows(started, e.column, lam)
            assert want.keys() == got.keys()
            assert all(math.isclose(want[k], got[k], rel_tol=1e-12, abs_tol=1e-12) for k in want)
        want = _effect_rows(fresh, e.column, 3.0)
        got = _effect_rows(projected, e.column, 3.0)
        assert all(math.isclose(want[k], got[k], rel_tol=1e-12, abs_tol=1e-12) for k in want)
    assert projected.lams == (3.0,) and projected.mu == fresh.mu


def test_popular_genre_threshold_keeps_and_drops_groups(spark):
    root = data_dir("sf0.001")
    every = {r["genres"]: r["n"] for r in profiling.genre_rating_intervals_all(spark, root).collect()}
    limit = sorted(every.values())[len(every) // 2]
    kept = profiling.genre_rating_intervals(spark, root, min_n=limit).collect()
    assert {r["genres"] for r in kept} == {g for g, n in every.items() if n >= limit}
    assert 0 < len(kept) < len(every)


def test_approximate_split_holds_out_the_share_of_each_band(spark):
    bands = splits.stratified_split_approx(spark, data_dir("sf0.001")).groupBy("band")
    sizes = bands.agg(F.count("*").alias("n"), F.count_if("held_out").alias("held")).collect()
    assert len(sizes) > 1
    assert all(r["held"] == -(-r["n"] // 10) for r in sizes)


@pytest.mark.parametrize("bins", [2, 50, 4096])
def test_exact_edges_equal_sorting(spark, bins):
    rng = np.random.default_rng(1)
    for values in (rng.normal(size=1001) * 1e6, np.append(rng.integers(0, 5, 500), [1e15, -1e15]), np.array([4.5]), np.array([1.0, 2.0])):
        rows = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
        edges = exact_edges(rows, "x", bins)
        assert edges.quantiles == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.75, 1])) and edges.n == len(values)
    assert exact_edges(rows.limit(0), "x") == BandEdges((), (), 0)
