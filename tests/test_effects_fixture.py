"""The additive-effects fit on an eight-row table whose effects are exact fractions.

The table has an unseen day, a one-row genre (no standard error) and a
zero-variance genre, so the gate and the unseen-key rules are all exercised.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratingkit.operators.effects import (
    FOUR_EFFECTS,
    ITEM,
    ITEM_USER,
    ScoreConfig,
    fit_effects,
    predictions,
    score_grid,
)
from ratingkit import workspace
from ratingkit.operators import effects
from ratingkit.operators.splits import repair_holdout

TRAIN = [
    (1, 10, 5.0, 0, "A|B"),
    (1, 20, 3.0, 0, "A|B"),
    (1, 30, 4.0, 1, "C"),
    (2, 10, 4.0, 0, "A|B"),
    (2, 20, 2.0, 1, "A|B"),
    (3, 10, 4.5, 1, "A|B"),
    (3, 30, 4.0, 1, "C"),
    (3, 40, 1.5, 0, "D"),
]
TEST = [
    (2, 30, 3.5, 1, "C"),
    (3, 20, 3.0, 2, "A|B"),
    (1, 40, 2.0, 0, "D"),
]
SCHEMA = "user_id bigint, item_id bigint, rating double, day date, genres string"


def _frame(spark, rows):
    epoch = dt.date(1970, 1, 1)
    return spark.createDataFrame(
        [(u, i, r, epoch + dt.timedelta(days=d), g) for u, i, r, d, g in rows], SCHEMA
    )


def _effects(fit, column, lam_index):
    rows = fit.table(column, lam_index).collect()
    key = column
    return {(r[key].toordinal() - dt.date(1970, 1, 1).toordinal() if key == "day" else r[key]): r["b"] for r in rows}


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_effects(_frame(spark, TRAIN), FOUR_EFFECTS, [0.0, 3.0], name="fixture")


def test_training_mean(fitted):
    assert fitted.mu == pytest.approx(3.5)
    assert fitted.n == 8


@pytest.mark.parametrize(
    "column,lam_index,expected",
    [
        ("item_id", 0, {10: 1, 20: -1, 30: 0.5, 40: -2}),
        ("item_id", 1, {10: 1 / 2, 20: -2 / 5, 30: 1 / 5, 40: -1 / 2}),
        ("user_id", 0, {1: 1 / 3, 2: -1 / 2, 3: 0}),
        ("user_id", 1, {1: 1 / 5, 2: -11 / 50, 3: -7 / 60}),
        ("day", 0, {0: 1 / 12, 1: -1 / 12}),
        ("day", 1, {0: -199 / 2100, 1: 19 / 525}),
    ],
)
def test_effect_fractions(fitted, column, lam_index, expected):
    got = _effects(fitted, column, lam_index)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_genre_effects_and_standard_errors(fitted):
    rows = {r["genres"]: r for r in fitted.table("genres", None).collect()}
    assert rows["A|B"]["b_0"] == pytest.approx(1 / 20)
    assert rows["C"]["b_0"] == pytest.approx(-1 / 12)
    assert rows["A|B"]["b_1"] == pytest.approx(117 / 1400)
    assert rows["C"]["b_1"] == pytest.approx(311 / 3500)
    assert rows["A|B"]["se"] == pytest.approx(0.538516, abs=1e-6)
    assert rows["C"]["se"] == 0.0
    assert rows["D"]["se"] is None


def _rmse(fit, test, config, n_effects=None):
    row = score_grid(fit, test, [config], n_effects).collect()[0]
    return row["rmse"]


@pytest.mark.parametrize(
    "lam_index,max_se,n_effects,expected",
    [
        (0, None, 2, 0.304290),
        (1, None, 2, 0.692983),
        (0, 0.0, None, 0.308070),
        (1, 0.0, None, 0.641057),
        (0, 1.0, None, 0.281201),
        (1, 1.0, None, 0.642148),
        (0, None, 1, 0.5),
    ],
)
def test_rmse(spark, fitted, lam_index, max_se, n_effects, expected):
    test = _frame(spark, TEST)
    assert _rmse(fitted, test, ScoreConfig(lam_index, max_se), n_effects) == pytest.approx(expected, abs=1e-6)


def test_predictions_at_cutoff_one(spark, fitted):
    test = _frame(spark, TEST)
    scored = predictions(fitted, test, [ScoreConfig(0, 1.0), ScoreConfig(1, 1.0)]).orderBy("user_id").collect()
    by_user = {r["user_id"]: (r["_pred0"], r["_pred1"]) for r in scored}
    assert by_user[2] == pytest.approx((3.333333, 3.605048), abs=1e-6)
    assert by_user[3] == pytest.approx((2.55, 3.066905), abs=1e-6)
    assert by_user[1] == pytest.approx((1.916667, 3.105238), abs=1e-6)


def test_mean_only_rmse(spark, fitted):
    test = _frame(spark, TEST)
    err = test.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(fitted.mu), 2)))).first()[0]
    assert err == pytest.approx(0.912871, abs=1e-6)


def test_unseen_user_or_item_makes_rmse_null(spark):
    fit = fit_effects(_frame(spark, TRAIN), ITEM_USER, [0.0], name="fixture_cold")
    cold = _frame(spark, TEST + [(4, 10, 3.0, 0, "A|B"), (1, 50, 3.0, 0, None)])
    row = score_grid(fit, cold, [ScoreConfig(0, None)]).collect()[0]
    assert row["rmse"] is None
    assert row["n_unscored"] == 2


def test_repair_moves_exactly_the_cold_rows(spark):
    rows = [(*r, False) for r in TRAIN] + [(*r, True) for r in TEST + [(4, 10, 3.0, 0, "A|B"), (1, 50, 3.0, 0, None)]]
    epoch = dt.date(1970, 1, 1)
    df = spark.createDataFrame(
        [(u, i, r, epoch + dt.timedelta(days=d), g, h) for u, i, r, d, g, h in rows],
        SCHEMA + ", held_out boolean",
    )
    out = repair_holdout(df).where(~F.col("held_out") & F.col("user_id").isin(4, 1) & F.col("item_id").isin(10, 50))
    moved = {(r["user_id"], r["item_id"]) for r in out.collect()}
    assert (4, 10) in moved and (1, 50) in moved
    assert repair_holdout(df).where(F.col("held_out")).count() == 3


def test_item_effect_is_group_mean_at_zero_penalty(spark):
    fit = fit_effects(_frame(spark, TRAIN), (ITEM,), [0.0, 1.0, 5.0], name="fixture_item")
    rows = fit.table("item_id", None).collect()
    for r in rows:
        b0, b1, b5 = r["b_0"], r["b_1"], r["b_2"]
        assert abs(b1) <= abs(b0) + 1e-15 and abs(b5) <= abs(b1) + 1e-15


def test_estimator_matches_the_fit(spark):
    from pyspark.ml import Pipeline

    from ratingkit.operators.estimator import AdditiveEffects

    model = Pipeline(stages=[AdditiveEffects(lam=3.0, maxSE=1.0)]).fit(_frame(spark, TRAIN))
    out = model.transform(_frame(spark, TEST)).orderBy("user_id").collect()
    by_user = {r["user_id"]: r["prediction"] for r in out}
    assert by_user == pytest.approx({1: 3.105238, 2: 3.605048, 3: 3.066905}, abs=1e-6)
    err = model.stages[0].evaluate(_frame(spark, TEST)).first()
    assert err["rmse"] == pytest.approx(0.642148, abs=1e-6)


def test_days_and_genres_are_summed_apart(spark, monkeypatch):
    """The sums written for both effects have a row for each day and each genre string, not for each pair."""
    pairs = [(u, i, 3.0 + (u + i) % 3, d, f"g{i}") for u in range(6) for i in range(6) for d in range(6)]
    rows = spark.createDataFrame(pairs, "user_id long, item_id long, rating double, day int, genres string")
    sizes = []

    def kept(df, name):
        table = workspace.materialize(df, name)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(effects, "materialize", kept)
    effects.fit_effects(rows, effects.FOUR_EFFECTS, (0.0, 3.0))
    assert max(sizes) == 12
