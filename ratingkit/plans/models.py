"""Additive-effects models fitted on the training split and scored on test.

The five models of the analysis, in the order it builds them: the training
mean; plus the item effect; plus the user effect; the shrunk item and user
model with its penalty tuned; and the shrunk four-effect model (item, user,
UTC day and gated genre string) with the genre gate and the penalty tuned.
"""

from __future__ import annotations

import math
import statistics
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.functions.columns import holdout_order_hash
from ratingkit.operators.effects import (
    DAY,
    FOUR_EFFECTS,
    GENRE,
    ITEM,
    ITEM_USER,
    EffectsFit,
    ScoreConfig,
    fit_effects,
    load_fit,
    predictions,
    raw_se,
    rmse,
    rmse_column,
    save_fit,
    score_grid,
    shared_fit,
)
from ratingkit.operators.joint import fit_jointly, penalised_loss
from ratingkit.operators.sweeps import Layout, pack, penalty_errors
from ratingkit.plans.splits import (
    TEST,
    THREE_WAY_SPLIT_CTE,
    dev_rows,
    test_rows,
    train_rows,
    validation_rows,
)
from ratingkit.workspace import cached_table, input_key, materialize, new_path, sent

DEFAULT_LAM = 3.0
DEFAULT_MAX_SE = 0.1
ACCURACY_TARGET = 0.86490
# Penalty grid 0, 0.25, ..., 10 and genre standard-error cutoffs 0, 0.1, ..., 1.
LAMBDA_GRID = tuple(i * 0.25 for i in range(41))
SE_CUTOFF_GRID = tuple(i / 10 for i in range(11))

METHOD_NAMES = (
    "Naive approach",
    "Movie effect model",
    "Movie + User effects model",
    "Regularized Movie + User Effect Model",
    "Reglarised Movie + User + Time + Genre Effects",
)


def fitted(spark: SparkSession, root: str, effects, lams, variant: str = "train") -> EffectsFit:
    """The fit of ``effects`` at ``lams``, shared with every job of the application.

    A fit at many penalties holds every single-penalty fit of the same effects,
    and a longer effect list starts from a shorter one's tables, so each
    effect table is fitted once per set of penalties and training rows.
    """
    scope = (spark.sparkContext.applicationId, input_key(root), variant)

    def build(prefit: EffectsFit | None) -> EffectsFit:
        train = train_rows(spark, root)
        inputs = None
        if variant == "dev_users":
            inputs = {"user_id": dev_rows(spark, root)}
            if prefit is None and tuple(effects[:1]) == (ITEM,):
                # The mean and the item effect come from train in this variant too.
                prefit = fitted(spark, root, (ITEM,), lams, "train")
        se = {GENRE.column: genre_se(spark, root)} if GENRE in effects else None
        return fit_effects(
            train, effects, lams, inputs=inputs, name=f"fit_{variant}", prefit=prefit, se_tables=se
        )

    return shared_fit(scope, effects, lams, build)


def genre_se(spark: SparkSession, root: str) -> DataFrame:
    """Raw-rating standard error per genre string on train, written once per session.

    Every fit with the gated genre effect needs it; it depends only on the
    training rows, so one pass serves them all.
    """
    return cached_table(
        spark, ("genre_se", input_key(root)), lambda: raw_se(train_rows(spark, root), GENRE), "genre_se"
    )


# ---------------------------------------------------------------- effects


def global_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and row count of the training split."""
    return train_rows(spark, root).agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """RMSE on test of predicting every rating by the training mean."""
    mu = train_rows(spark, root).agg(F.avg("rating")).first()[0]
    mu_col = F.lit(mu).cast("double")
    return test_rows(spark, root).agg(
        mu_col.alias("mu"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mu_col, 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )


def _effect(spark, root, effects, lam, column) -> DataFrame:
    fit = fitted(spark, root, effects, (lam,))
    cols = [column, "b", "n"] + (["se"] if column == "genres" else [])
    return fit.table(column, 0).select(*cols)


def item_effect(spark: SparkSession, root: str) -> DataFrame:
    """Unshrunk item effect: mean of (rating - mu) per item."""
    return _effect(spark, root, (ITEM,), 0.0, "item_id")


def user_effect(spark: SparkSession, root: str) -> DataFrame:
    """Unshrunk user effect on what the unshrunk item effect leaves."""
    return _effect(spark, root, ITEM_USER, 0.0, "user_id")


def regularized_item_effect(spark: SparkSession, root: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Item effect shrunk by ``lam``: sum(rating - mu) / (n + lam)."""
    return _effect(spark, root, (ITEM,), lam, "item_id")


def regularized_user_effect(spark: SparkSession, root: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """User effect shrunk by ``lam`` on what the shrunk item effect leaves."""
    return _effect(spark, root, ITEM_USER, lam, "user_id")


def day_effect(spark: SparkSession, root: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """Shrunk UTC-day effect on what shrunk item and user effects leave."""
    return _effect(spark, root, (*ITEM_USER, DAY), lam, "day")


def day_effect_unshrunk(spark: SparkSession, root: str) -> DataFrame:
    """Day effect at penalty 0, on unshrunk item and user effects."""
    return _effect(spark, root, (*ITEM_USER, DAY), 0.0, "day")


def genre_effect_gated(
    spark: SparkSession, root: str, lam: float = DEFAULT_LAM, max_se: float = DEFAULT_MAX_SE
) -> DataFrame:
    """Shrunk genre-string effect, kept where the raw-rating standard error is <= max_se."""
    return _effect(spark, root, FOUR_EFFECTS, lam, "genres").where(F.col("se") <= F.lit(max_se))


def genre_effect_unshrunk(spark: SparkSession, root: str) -> DataFrame:
    """Genre-string effect at penalty 0 with its raw-rating standard error, ungated."""
    return _effect(spark, root, FOUR_EFFECTS, 0.0, "genres")


# ---------------------------------------------------------------- scoring


def predict_item_user(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions of the unshrunk item model and of the item and user model, side by side.

    A prediction is null when the item, or for the second model the user, is missing from train.
    """
    fit = fitted(spark, root, ITEM_USER, (0.0,))
    items = fit.table("item_id").select("item_id", F.col("b").alias("_item"))
    users = fit.table("user_id").select("user_id", F.col("b").alias("_user"))
    rows = test_rows(spark, root).select("rating_id", "user_id", "item_id", "rating")
    one = F.lit(fit.mu) + F.col("_item")
    return (
        rows.join(items, "item_id", "left")
        .join(users, "user_id", "left")
        .select(
            "rating_id",
            "user_id",
            "item_id",
            "rating",
            one.alias("prediction_item"),
            (one + F.col("_user")).alias("prediction_item_user"),
        )
    )


def predict(fit: EffectsFit, rows: DataFrame, max_se: float | None) -> DataFrame:
    """``rows`` with the ``prediction`` of the fit's first penalty."""
    scored = predictions(fit, rows, [ScoreConfig(0, max_se)])
    return scored.withColumnRenamed("_pred0", "prediction").drop("_unscored")


def predict_ratings(
    spark: SparkSession, root: str, lam: float = DEFAULT_LAM, max_se: float = DEFAULT_MAX_SE
) -> DataFrame:
    """Four-effect predictions for every test row."""
    fit = fitted(spark, root, FOUR_EFFECTS, (lam,))
    out = predict(fit, test_rows(spark, root), max_se)
    return out.select("rating_id", "user_id", "item_id", "rating", "prediction")


def rmse_four_effects(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the four-effect predictions on test, with unscored rows counted."""
    return rmse(predict_ratings(spark, root)).select("rmse", "n", "n_unscored")


def rmse_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Four-effect test error per genre string (null genres as one group)."""
    fit = fitted(spark, root, FOUR_EFFECTS, (DEFAULT_LAM,))
    scored = predict(fit, test_rows(spark, root), DEFAULT_MAX_SE)
    return rmse(scored, by=["genres"]).select("genres", "n", "n_unscored", "rmse")


def _rmse_by_support(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Four-effect test error grouped by the decade of ``key``'s training-rating count."""
    fit = fitted(spark, root, FOUR_EFFECTS, (DEFAULT_LAM,))
    scored = predict(fit, test_rows(spark, root), DEFAULT_MAX_SE)
    counts = fit.table(key).select(key, F.col("n").alias("_key_n"))
    support = (F.length(F.col("_key_n").cast("string")) - 1).cast("int")
    g = (
        scored.join(counts, key, "left")
        .withColumn("support", support)
        .groupBy("support")
        .agg(
            F.count_distinct(key).alias("n_keys"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction").isNull()).alias("n_unscored"),
            F.sum(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("_sse"),
        )
    )
    lo = F.pow(F.lit(10), F.col("support")).cast("bigint")
    return g.select(
        "support",
        lo.alias("lo"),
        (lo * 10 - 1).alias("hi"),
        "n_keys",
        "n",
        "n_unscored",
        rmse_column(F.col("_sse"), F.col("n"), F.col("n_unscored")).alias("rmse"),
    )


def rmse_by_item_support(spark: SparkSession, root: str) -> DataFrame:
    """Four-effect test error by how many training ratings the item has, in decades.

    ``support`` is the number of decimal digits of the item's training count
    minus one (floor of its log10, computed exactly): 0 for 1-9 ratings, 1 for
    10-99, and so on, with ``lo``..``hi`` the counts it covers and ``n_items``
    the distinct test items in the group. Items missing from training form the
    null group, whose rows are unscored. Rarely rated items are the ones
    shrinkage is meant to help, so this shows where the penalty matters. The
    grouping has a handful of keys and combines map-side.
    """
    return _rmse_by_support(spark, root, "item_id").withColumnRenamed("n_keys", "n_items")


def rmse_by_user_support(spark: SparkSession, root: str) -> DataFrame:
    """Four-effect test error by how many training ratings the user has, in decades.

    As ``rmse_by_item_support`` with users: ``n_users`` counts the distinct
    test users per group. Light users get the noisiest user effects.
    """
    return _rmse_by_support(spark, root, "user_id").withColumnRenamed("n_keys", "n_users")


# ---------------------------------------------------------------- tuning


def _mark_best(df: DataFrame, param: str) -> DataFrame:
    """``is_best``: the least non-null rmse, ties to the smallest parameter.

    All settings are summed over the same rows in one pass, so settings that
    predict alike have identical errors.

    The grid table has one row per grid point, so a global window is cheap.
    """
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col(param).asc())
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.withColumn("is_best", (F.col("_rank") == 1) & F.col("rmse").isNotNull()).drop("_rank")


def _grid_frame(spark: SparkSession, grid: DataFrame, params: list[tuple]) -> DataFrame:
    names = "config int, lam double, max_se double"
    p = spark.createDataFrame([(i, *row) for i, row in enumerate(params)], names)
    return grid.join(F.broadcast(p), "config")


def _sweep(spark, root, name: str, build) -> DataFrame:
    return cached_table(spark, (name, input_key(root)), build, name)


_layouts: dict[tuple, Layout] = {}


def _packed_dev(spark: SparkSession, root: str) -> Layout:
    """Train and test ratings packed by user, test held out; laid out once for all sweeps of the application."""
    key = (spark.sparkContext.applicationId, input_key(root))
    if key not in _layouts:
        fold = F.when(F.col("split") == TEST, 0).otherwise(-1)
        _layouts[key] = pack(dev_rows(spark, root).withColumn("fold", fold))
    return _layouts[key]


def _penalty_sweep(spark: SparkSession, root: str, n_effects: int, max_se: float | None) -> DataFrame:
    """Test error at each grid penalty; null if any row can't be scored."""
    squares, n, n_unscored = penalty_errors(_packed_dev(spark, root), LAMBDA_GRID, max_se, n_effects)[0]
    errors = [math.sqrt(s / n) if n and not n_unscored else None for s in squares]
    rows = [(lam, max_se, e, n_unscored) for lam, e in zip(LAMBDA_GRID, errors, strict=True)]
    return _mark_best(spark.createDataFrame(rows, "lam double, max_se double, rmse double, n_unscored bigint"), "lam")


def tune_lambda_item_user(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the shrunk item + user model at each grid penalty."""

    def build() -> DataFrame:
        return _penalty_sweep(spark, root, 2, None).select("lam", "rmse", "n_unscored", "is_best")

    return _sweep(spark, root, "tune_lambda_item_user", build)


def tune_se_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the unshrunk four-effect model at each genre standard-error cutoff."""

    def build() -> DataFrame:
        fit = fitted(spark, root, FOUR_EFFECTS, (0.0,))
        configs = [ScoreConfig(0, c) for c in SE_CUTOFF_GRID]
        grid = score_grid(fit, test_rows(spark, root), configs)
        params = [(0.0, c) for c in SE_CUTOFF_GRID]
        return _mark_best(_grid_frame(spark, grid, params), "max_se").select(
            "max_se", "rmse", "n_unscored", "is_best"
        )

    return _sweep(spark, root, "tune_se_cutoff", build)


def _best(df: DataFrame, param: str, default: float) -> float:
    row = df.where(F.col("is_best")).select(param).first()
    return float(row[0]) if row is not None else default


def best_se_cutoff(spark: SparkSession, root: str) -> float:
    """The chosen cutoff; with no scorable cutoff the default gate is kept."""
    return _best(tune_se_cutoff(spark, root), "max_se", DEFAULT_MAX_SE)


def tune_lambda_full(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the shrunk four-effect model at each penalty, cutoff fixed at the tuned one."""

    def build() -> DataFrame:
        sweep = _penalty_sweep(spark, root, 4, best_se_cutoff(spark, root))
        return sweep.select("lam", "max_se", "rmse", "n_unscored", "is_best")

    return _sweep(spark, root, "tune_lambda_full", build)


def best_lambda_full(spark: SparkSession, root: str) -> float:
    return _best(tune_lambda_full(spark, root), "lam", DEFAULT_LAM)


FOLDS = 5


def cross_validate_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Error of the four-effect model at each grid penalty over five folds of train and test, and its spread.

    ``rmse`` is taken over the rows of all folds, ``fold_sd`` is the standard deviation of the folds' own errors. Rows whose
    item or user only occurs in their own fold are left out and counted in ``n_unscored``.
    """

    def build() -> DataFrame:
        fold = F.conv(F.substring(holdout_order_hash("fold", "rating_id"), 1, 8), 16, 10).cast("bigint") % FOLDS
        layout = pack(dev_rows(spark, root).withColumn("fold", fold), range(FOLDS))
        folds = penalty_errors(layout, LAMBDA_GRID, DEFAULT_MAX_SE).values()
        n, n_unscored = sum(f[1] for f in folds), sum(f[2] for f in folds)
        rows = []
        for k, lam in enumerate(LAMBDA_GRID):
            own = [math.sqrt(squares[k] / size) for squares, size, _ in folds if size]
            error = math.sqrt(sum(squares[k] for squares, _, _ in folds) / n) if n else None
            rows.append((lam, error, statistics.stdev(own) if len(own) > 1 else None, n_unscored))
        best = next((r[0] for r in rows if n and r[1] <= min(r[1] for r in rows) + 1e-9), None)
        schema = "lam double, rmse double, fold_sd double, n_unscored bigint, is_best boolean"
        return spark.createDataFrame([(*r, r[0] == best) for r in rows], schema)

    return _sweep(spark, root, "cross_validate_penalty", build)


_EFFECT_LABELS = {"item_id": "item", "user_id": "user", "day": "day", "genres": "genre"}


def effects_by_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Item, user, day and genre effects of the four-effect fit at every penalty of the grid.

    One row per (effect, key, penalty): ``b`` is the shrunk effect, ``n`` the
    key's training rows and ``se`` the genre's raw-rating standard error (null
    for the other effects). ``key`` is the key as text (a date as yyyy-MM-dd; a
    null genre string stays null). The fit is the one the penalty sweep uses,
    whose tables already hold one column per penalty, so this only unpivots them.
    """
    fit = fitted(spark, root, FOUR_EFFECTS, LAMBDA_GRID)
    parts = []
    for column, label in _EFFECT_LABELS.items():
        t = fit.table(column, None)
        se = F.col("se") if "se" in t.columns else F.lit(None).cast("double")
        per_lam = F.array(
            *[F.struct(F.lit(lam).alias("lam"), F.col(f"b_{k}").alias("b")) for k, lam in enumerate(fit.lams)]
        )
        parts.append(
            t.select(
                F.lit(label).alias("effect"),
                F.col(column).cast("string").alias("key"),
                F.col("n").cast("bigint").alias("n"),
                se.alias("se"),
                F.inline(per_lam),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("effect", "key", "lam", "b", "n", "se")


def argmin_param(spark: SparkSession, root: str) -> DataFrame:
    """The winning penalty and its error from the item + user sweep (nulls ignored)."""
    sweep = tune_lambda_item_user(spark, root).where(F.col("rmse").isNotNull())
    win = sweep.agg(F.min_by(F.struct("lam", "rmse"), F.struct("rmse", "lam")).alias("w"))
    return win.select(F.col("w.lam").alias("lam"), F.col("w.rmse").alias("rmse"))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the five models in the order the analysis builds them.

    Steps 4 and 5 report the best score of their sweeps, measured on the
    split they were tuned on.
    """

    def build() -> DataFrame:
        test = test_rows(spark, root)
        base = mean_baseline(spark, root).select(F.lit(1).alias("step"), "rmse")
        fit0 = fitted(spark, root, ITEM_USER, (0.0,))
        one = score_grid(fit0, test, [ScoreConfig(0, None)], n_effects=1).select(F.lit(2).alias("step"), "rmse")
        two = score_grid(fit0, test, [ScoreConfig(0, None)]).select(F.lit(3).alias("step"), "rmse")
        four = (
            tune_lambda_item_user(spark, root)
            .agg(F.min("rmse").alias("rmse"))
            .select(F.lit(4).alias("step"), "rmse")
        )
        five = tune_lambda_full(spark, root).agg(F.min("rmse").alias("rmse")).select(F.lit(5).alias("step"), "rmse")
        names = spark.createDataFrame(list(enumerate(METHOD_NAMES, start=1)), "step int, method string")
        board = base.unionByName(one).unionByName(two).unionByName(four).unionByName(five)
        return board.join(F.broadcast(names), "step").select(
            F.col("step").cast("int").alias("step"), "method", "rmse"
        )

    return _sweep(spark, root, "model_leaderboard", build)


def error_bars(rows: DataFrame, predictions: list[str], label: str = "rating") -> list[tuple[float | None, ...]]:
    """For each prediction its RMSE, that error's standard deviation, the gain over the one before and the gain's.

    The deviations are those over endlessly many redraws of the rows, with the same draw for all predictions. To
    first order an RMSE moves with the mean of the squared errors, so one pass over the rows gives them
    without drawing any. A prediction that is null in some row has no error.
    """
    squares = [F.pow(F.col(label) - F.col(p), 2) for p in predictions]
    following = [a * b for a, b in zip(squares, squares[1:], strict=False)]
    sums = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count(p) for p in predictions]).alias("known"),
        *[F.array(*[F.avg(c) for c in cs]).alias(name) for name, cs in (("e2", squares), ("e4", [s * s for s in squares]), ("both", following))],
    ).first()
    n, out = sums["n"], []
    for k in range(len(predictions)):
        if not n or sums["known"][k] < n:
            out.append((None,) * 4)
            continue
        mean, spread = sums["e2"][k], max(sums["e4"][k] - sums["e2"][k] ** 2, 0.0)
        error = math.sqrt(mean)
        row = [error, math.sqrt(spread / n) / (2 * error) if error else 0.0, None, None]
        if k and out[-1][0] is not None:
            before = out[-1][0]
            spread_before = max(sums["e4"][k - 1] - before**4, 0.0)
            scales = [1 / (2 * e) if e else 0.0 for e in (before, error)]
            common = sums["both"][k - 1] - sums["e2"][k - 1] * mean
            variance = scales[0] ** 2 * spread_before + scales[1] ** 2 * spread - 2 * scales[0] * scales[1] * common
            row[2:] = before - error, math.sqrt(max(variance, 0.0) / n)
        out.append(tuple(row))
    return out


def leaderboard_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test ratings with the predictions ``step1`` to ``step5`` behind the leaderboard."""
    shrunk = _best(tune_lambda_item_user(spark, root), "lam", DEFAULT_LAM)
    plain, two = (fitted(spark, root, ITEM_USER, (lam,)) for lam in (0.0, shrunk))
    four = fitted(spark, root, FOUR_EFFECTS, (best_lambda_full(spark, root),))
    rows = test_rows(spark, root).withColumn("step1", F.lit(plain.mu))
    steps = [(plain, 1, None), (plain, 2, None), (two, 2, None), (four, 4, best_se_cutoff(spark, root))]
    for step, (fit, n_effects, max_se) in enumerate(steps, start=2):
        rows = predictions(fit, rows, [ScoreConfig(0, max_se)], n_effects)
        rows = rows.withColumnRenamed("_pred0", f"step{step}").drop("_unscored")
    return rows


def model_error_bars(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard with error bars of two standard deviations, and each model's gain over the one before."""

    def build() -> DataFrame:
        bars = error_bars(leaderboard_predictions(spark, root), [f"step{k}" for k in range(1, 6)])
        rows = []
        for step, (method, (error, se, gain, gain_se)) in enumerate(zip(METHOD_NAMES, bars, strict=True), start=1):
            ends = (None, None) if error is None else (error - 2 * se, error + 2 * se)
            rows.append((step, method, error, se, *ends, gain, gain_se))
        schema = "step int, method string, rmse double, se double, lo double, hi double, gain double, gain_se double"
        return spark.createDataFrame(rows, schema)

    return _sweep(spark, root, "model_error_bars", build)


# ---------------------------------------------------------------- joint fit

EFFECT_KEYS = ("item", "user", "day", "genre")


def joint_fit(spark: SparkSession, root: str, lam: float = DEFAULT_LAM) -> DataFrame:
    """All four effects of the training ratings fitted together, written once; see :func:`fit_jointly`."""

    def build() -> DataFrame:
        start = fitted(spark, root, FOUR_EFFECTS, (lam,))
        return fit_jointly(train_rows(spark, root), start, lam)

    return _sweep(spark, root, "joint_effects", build)


def joint_effects(spark: SparkSession, root: str) -> DataFrame:
    """Item, user, day and genre effects that together have the least penalised loss on the training ratings.

    ``joint_effects_report`` compares them with the fit of one effect after another; it is written too.
    """
    joint_effects_report(spark, root)
    return joint_fit(spark, root)


def joint_effects_report(spark: SparkSession, root: str) -> DataFrame:
    """Penalised loss on train and RMSE on test of the effects fitted one after another and of those fitted together."""

    def build() -> DataFrame:
        apart = fitted(spark, root, FOUR_EFFECTS, (DEFAULT_LAM,))
        together, table = replace(apart, tables={}), joint_fit(spark, root)
        together.effects = tuple(replace(e, gated=False) for e in apart.effects)
        for e, kind in zip(apart.effects, EFFECT_KEYS, strict=True):
            key = F.date_from_unix_date(F.col("id").cast("int")) if kind == "day" else F.col("genres" if kind == "genre" else "id")
            together.tables[e.column] = table.filter(F.col("effect") == kind).select(key.alias(e.column), F.col("b").alias("b_0"), "n")
        together.tables["item_id"] = sent(together.tables["item_id"])
        rows = []
        for name, fit in (("one after another", replace(apart, effects=together.effects)), ("together", together)):
            loss = penalised_loss(fit, train_rows(spark, root), DEFAULT_LAM)
            rows.append((name, loss, rmse(predict(fit, test_rows(spark, root), None)).first()["rmse"]))
        return spark.createDataFrame(rows, "fit string, loss double, test_rmse double")

    return _sweep(spark, root, "joint_effects_report", build)


# ---------------------------------------------------------------- final check


_saved: dict[tuple, str] = {}


def final_model(spark: SparkSession, root: str, variant: str = "train") -> str:
    """The folder of the tuned four-effect model, fitted and saved once per application and input.

    ``load_fit`` reads it. ``variant`` ``dev_users`` takes the user effects from train plus test.
    """
    key = (spark.sparkContext.applicationId, input_key(root), variant)
    if key not in _saved:
        max_se = best_se_cutoff(spark, root)
        fit = fitted(spark, root, FOUR_EFFECTS, (best_lambda_full(spark, root),), variant)
        path = new_path(spark, f"final_{variant}_model")
        save_fit(spark, fit, path, max_se)
        _saved[key] = path
    return _saved[key]


def _final(spark: SparkSession, root: str, variant: str) -> DataFrame:
    fit, max_se = load_fit(spark, final_model(spark, root, variant))
    lam = fit.lams[0]
    scored = materialize(
        predict(fit, validation_rows(spark, root), max_se).select(
            "rating_id", "user_id", "item_id", "rating", "prediction"
        ),
        f"final_{variant}_predictions",
    )
    return rmse(scored).select(
        F.lit(lam).alias("lam"),
        F.lit(max_se).alias("max_se"),
        "rmse",
        "n",
        "n_unscored",
        (F.col("rmse") < F.lit(ACCURACY_TARGET)).alias("meets_target"),
    )


def final_validation(spark: SparkSession, root: str) -> DataFrame:
    """Tune the cutoff and penalty, refit on train and score the untouched validation split.

    The model is saved with its effect tables (see ``final_model``), and its predictions are written.
    """
    return _final(spark, root, "train")


def final_validation_dev_users(spark: SparkSession, root: str) -> DataFrame:
    """As ``final_validation`` with user effects fitted on train plus test."""
    return _final(spark, root, "dev_users")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered under their own names. ``_effects_sql``
# spells the sequential fit out with the penalty as a join key; tests compare
# the jobs above with these statements.



def _effects_sql(p: str, lams: str, user_rows: str = "t") -> str:
    """CTEs ``{p}bi``, ``{p}bu``, ``{p}bt``, ``{p}bg`` keyed by (lam, key), fitted on ``t``.

    The user effect is fitted on ``user_rows``, with mu and item effects from ``t``.
    """
    return f""",
{p}lams AS ({lams}),
{p}bi AS (
  SELECT l.lam, t.item_id, sum(t.rating - m.mu) / (count(*) + l.lam) AS b, count(*) AS n
  FROM t, m, {p}lams l GROUP BY l.lam, t.item_id),
{p}bu AS (
  SELECT i.lam, t.user_id, sum(t.rating - m.mu - i.b) / (count(*) + i.lam) AS b, count(*) AS n
  FROM {user_rows} t CROSS JOIN m JOIN {p}bi i ON t.item_id = i.item_id GROUP BY i.lam, t.user_id),
{p}bt AS (
  SELECT i.lam, t.day, sum(t.rating - m.mu - i.b - u.b) / (count(*) + i.lam) AS b, count(*) AS n
  FROM t CROSS JOIN m JOIN {p}bi i ON t.item_id = i.item_id
  JOIN {p}bu u ON t.user_id = u.user_id AND u.lam = i.lam GROUP BY i.lam, t.day),
{p}bg AS (
  SELECT i.lam, t.genres, sum(t.rating - m.mu - i.b - u.b - d.b) / (count(*) + i.lam) AS b, count(*) AS n,
         stddev_samp(t.rating) / sqrt(count(*)) AS se
  FROM t CROSS JOIN m JOIN {p}bi i ON t.item_id = i.item_id
  JOIN {p}bu u ON t.user_id = u.user_id AND u.lam = i.lam
  JOIN {p}bt d ON t.day = d.day AND d.lam = i.lam GROUP BY i.lam, t.genres)"""


def _score_sql(p: str, rows: str, cutoffs: str, n_effects: int = 4) -> str:
    """Per (lam, max_se): n, n_unscored and rmse of predicting ``rows``."""
    day = f"LEFT JOIN {p}bt d ON s.day = d.day AND d.lam = l.lam" if n_effects >= 3 else ""
    genre = (
        f"LEFT JOIN {p}bg g ON s.genres IS NOT DISTINCT FROM g.genres AND g.lam = l.lam" if n_effects >= 4 else ""
    )
    user = f"LEFT JOIN {p}bu u ON s.user_id = u.user_id AND u.lam = l.lam" if n_effects >= 2 else ""
    terms = ["m.mu", "i.b"]
    if n_effects >= 2:
        terms.append("u.b")
    if n_effects >= 3:
        terms.append("coalesce(d.b, 0)")
    if n_effects >= 4:
        terms.append("coalesce(CASE WHEN c.max_se IS NULL OR g.se <= c.max_se THEN g.b END, 0)")
    pred = " + ".join(terms)
    return f"""
  SELECT lam, max_se, count(*) AS n, count(*) - count(pred) AS n_unscored,
         CASE WHEN count(*) = count(pred) AND count(*) > 0
              THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse
  FROM (
    SELECT l.lam, c.max_se, s.rating, {pred} AS pred
    FROM {rows} s CROSS JOIN m CROSS JOIN {p}lams l CROSS JOIN ({cutoffs}) c
    LEFT JOIN {p}bi i ON s.item_id = i.item_id AND i.lam = l.lam
    {user} {day} {genre}
  ) GROUP BY lam, max_se"""


_MODEL_BASE = (
    THREE_WAY_SPLIT_CTE
    + """,
t AS (SELECT * FROM split WHERE split = 'train'),
s_test AS (SELECT * FROM split WHERE split = 'test'),
s_val AS (SELECT * FROM split WHERE split = 'validation'),
m AS (SELECT avg(rating) AS mu FROM t)"""
)

_LAMBDA_GRID_SQL = "SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(41) r(i)"
_CUTOFF_GRID_SQL = "SELECT CAST(i AS DOUBLE) / 10 AS max_se FROM range(11) r(i)"
_NO_CUTOFF_SQL = "SELECT CAST(NULL AS DOUBLE) AS max_se"


def _lam(x: float) -> str:
    return f"SELECT CAST({x} AS DOUBLE) AS lam"


GLOBAL_MEAN_SQL = _MODEL_BASE + "\nSELECT mu, (SELECT count(*) FROM t) AS n FROM m"

MEAN_BASELINE_SQL = (
    _MODEL_BASE
    + """
SELECT (SELECT mu FROM m) AS mu, sqrt(avg((rating - m.mu) * (rating - m.mu))) AS rmse, count(*) AS n
FROM s_test CROSS JOIN m"""
)

ITEM_EFFECT_SQL = _MODEL_BASE + _effects_sql("", _lam(0)) + "\nSELECT item_id, b, n FROM bi"
USER_EFFECT_SQL = _MODEL_BASE + _effects_sql("", _lam(0)) + "\nSELECT user_id, b, n FROM bu"
REGULARIZED_ITEM_EFFECT_SQL = _MODEL_BASE + _effects_sql("", _lam(3)) + "\nSELECT item_id, b, n FROM bi"
REGULARIZED_USER_EFFECT_SQL = _MODEL_BASE + _effects_sql("", _lam(3)) + "\nSELECT user_id, b, n FROM bu"
DAY_EFFECT_SQL = _MODEL_BASE + _effects_sql("", _lam(3)) + "\nSELECT day, b, n FROM bt"
DAY_EFFECT_UNSHRUNK_SQL = _MODEL_BASE + _effects_sql("", _lam(0)) + "\nSELECT day, b, n FROM bt"
GENRE_EFFECT_GATED_SQL = _MODEL_BASE + _effects_sql("", _lam(3)) + "\nSELECT genres, b, n, se FROM bg WHERE se <= 0.1"
GENRE_EFFECT_UNSHRUNK_SQL = _MODEL_BASE + _effects_sql("", _lam(0)) + "\nSELECT genres, b, n, se FROM bg"

_PREDICT_SQL = """
SELECT s.rating_id, s.user_id, s.item_id, s.rating, s.genres,
       CASE WHEN i.b IS NOT NULL AND u.b IS NOT NULL
            THEN m.mu + i.b + u.b + coalesce(d.b, 0) + coalesce(CASE WHEN g.se <= 0.1 THEN g.b END, 0) END
         AS prediction
FROM s_test s CROSS JOIN m
LEFT JOIN bi i ON s.item_id = i.item_id
LEFT JOIN bu u ON s.user_id = u.user_id
LEFT JOIN bt d ON s.day = d.day
LEFT JOIN bg g ON s.genres IS NOT DISTINCT FROM g.genres"""

PREDICT_RATINGS_SQL = (
    _MODEL_BASE
    + _effects_sql("", _lam(3))
    + f",\npred AS ({_PREDICT_SQL})\nSELECT rating_id, user_id, item_id, rating, prediction FROM pred"
)

PREDICT_ITEM_USER_SQL = (
    _MODEL_BASE
    + _effects_sql("", _lam(0))
    + """
SELECT s.rating_id, s.user_id, s.item_id, s.rating,
       m.mu + i.b AS prediction_item, m.mu + i.b + u.b AS prediction_item_user
FROM s_test s CROSS JOIN m LEFT JOIN bi i ON s.item_id = i.item_id LEFT JOIN bu u ON s.user_id = u.user_id"""
)

RMSE_SQL = (
    _MODEL_BASE
    + _effects_sql("", _lam(3))
    + f""",
pred AS ({_PREDICT_SQL})
SELECT CASE WHEN count(*) = count(prediction) AND count(*) > 0
            THEN sqrt(avg((rating - prediction) * (rating - prediction))) END AS rmse,
       count(*) AS n, count(*) - count(prediction) AS n_unscored
FROM pred"""
)

RMSE_BY_GENRE_SQL = (
    _MODEL_BASE
    + _effects_sql("", _lam(3))
    + f""",
pred AS ({_PREDICT_SQL})
SELECT genres, count(*) AS n, count(*) - count(prediction) AS n_unscored,
       CASE WHEN count(*) = count(prediction)
            THEN sqrt(avg((rating - prediction) * (rating - prediction))) END AS rmse
FROM pred GROUP BY genres"""
)


def _rmse_by_support_sql(key: str, table: str, n_keys: str) -> str:
    return (
        _MODEL_BASE
        + _effects_sql("", _lam(3))
        + f""",
pred AS ({_PREDICT_SQL}),
g AS (
  SELECT length(CAST(e.n AS VARCHAR)) - 1 AS support, p.{key} AS k, p.rating, p.prediction
  FROM pred p LEFT JOIN {table} e ON p.{key} = e.{key}
)
SELECT support, CAST(pow(10, support) AS BIGINT) AS lo, CAST(pow(10, support) AS BIGINT) * 10 - 1 AS hi,
       count(DISTINCT k) AS {n_keys}, count(*) AS n, count(*) - count(prediction) AS n_unscored,
       CASE WHEN count(*) = count(prediction) AND count(*) > 0
            THEN sqrt(avg((rating - prediction) * (rating - prediction))) END AS rmse
FROM g GROUP BY support"""
    )


RMSE_BY_ITEM_SUPPORT_SQL = _rmse_by_support_sql("item_id", "bi", "n_items")
RMSE_BY_USER_SUPPORT_SQL = _rmse_by_support_sql("user_id", "bu", "n_users")


def _best_sql(src: str, param: str) -> str:
    return f"""
  SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9) ASC NULLS LAST, {param}) = 1 AS is_best
  FROM ({src})"""


_ITEM_USER_SWEEP = _score_sql("", "s_test", _NO_CUTOFF_SQL, n_effects=2)
_CUTOFF_SWEEP = _score_sql("z", "s_test", _CUTOFF_GRID_SQL)

TUNE_LAMBDA_ITEM_USER_SQL = (
    _MODEL_BASE
    + _effects_sql("", _LAMBDA_GRID_SQL)
    + f"\nSELECT lam, rmse, n_unscored, is_best FROM ({_best_sql(_ITEM_USER_SWEEP, 'lam')})"
)

TUNE_SE_CUTOFF_SQL = (
    _MODEL_BASE
    + _effects_sql("z", _lam(0))
    + f"\nSELECT max_se, rmse, n_unscored, is_best FROM ({_best_sql(_CUTOFF_SWEEP, 'max_se')})"
)

_FULL_BASE = (
    _MODEL_BASE
    + _effects_sql("z", _lam(0))
    + f""",
cut AS (SELECT coalesce((SELECT max_se FROM ({_best_sql(_CUTOFF_SWEEP, 'max_se')}) WHERE is_best), 0.1) AS max_se)"""
    + _effects_sql("", _LAMBDA_GRID_SQL)
    + f""",
full_sweep AS ({_best_sql(_score_sql("", "s_test", "SELECT max_se FROM cut"), "lam")})"""
)

TUNE_LAMBDA_FULL_SQL = _FULL_BASE + "\nSELECT lam, max_se, rmse, n_unscored, is_best FROM full_sweep"

EFFECTS_BY_PENALTY_SQL = (
    _MODEL_BASE
    + _effects_sql("", _LAMBDA_GRID_SQL)
    + """
SELECT 'item' AS effect, CAST(item_id AS VARCHAR) AS key, lam, b, n, CAST(NULL AS DOUBLE) AS se FROM bi
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), lam, b, n, NULL FROM bu
UNION ALL SELECT 'day', CAST(day AS VARCHAR), lam, b, n, NULL FROM bt
UNION ALL SELECT 'genre', genres, lam, b, n, se FROM bg"""
)

ARGMIN_PARAM_SQL = (
    _MODEL_BASE
    + _effects_sql("", _LAMBDA_GRID_SQL)
    + f"\nSELECT lam, rmse FROM ({_best_sql(_ITEM_USER_SWEEP, 'lam')}) WHERE is_best"
    + "\nUNION ALL SELECT NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM ("
    + _best_sql(_ITEM_USER_SWEEP, "lam")
    + ") WHERE is_best)"
)

MODEL_LEADERBOARD_SQL = (
    _FULL_BASE
    + _effects_sql("o", _lam(0))
    + f""",
iu AS ({_score_sql("", "s_test", _NO_CUTOFF_SQL, n_effects=2)})
SELECT 1 AS step, 'Naive approach' AS method,
       (SELECT sqrt(avg((rating - m.mu) * (rating - m.mu))) FROM s_test CROSS JOIN m) AS rmse
UNION ALL SELECT 2, 'Movie effect model', (SELECT rmse FROM ({_score_sql("o", "s_test", _NO_CUTOFF_SQL, 1)}))
UNION ALL SELECT 3, 'Movie + User effects model', (SELECT rmse FROM ({_score_sql("o", "s_test", _NO_CUTOFF_SQL, 2)}))
UNION ALL SELECT 4, 'Regularized Movie + User Effect Model', (SELECT min(rmse) FROM iu)
UNION ALL SELECT 5, 'Reglarised Movie + User + Time + Genre Effects', (SELECT min(rmse) FROM full_sweep)"""
)

FINAL_VALIDATION_SQL = (
    _FULL_BASE
    + """,
best AS (SELECT coalesce((SELECT lam FROM full_sweep WHERE is_best), 3.0) AS lam, (SELECT max_se FROM cut) AS max_se)"""
    + _effects_sql("f", "SELECT lam FROM best")
    + f""",
v AS ({_score_sql("f", "s_val", "SELECT max_se FROM cut")})
SELECT lam, max_se, rmse, n, n_unscored, rmse < 0.86490 AS meets_target FROM v"""
)

FINAL_VALIDATION_DEV_USERS_SQL = (
    _FULL_BASE
    + """,
s_dev AS (SELECT * FROM split WHERE split IN ('train', 'test')),
best AS (SELECT coalesce((SELECT lam FROM full_sweep WHERE is_best), 3.0) AS lam, (SELECT max_se FROM cut) AS max_se)"""
    + _effects_sql("f", "SELECT lam FROM best", user_rows="s_dev")
    + f""",
v AS ({_score_sql("f", "s_val", "SELECT max_se FROM cut")})
SELECT lam, max_se, rmse, n, n_unscored, rmse < 0.86490 AS meets_target FROM v"""
)
