"""Regularized additive effects: rating ~ mu + b_item + b_user + b_day + b_genre.

Each effect is a shrunken group mean of what the earlier effects leave:
starting from ``r = rating - mu``, for each key in order
``b[key] = sum(r) / (n + lam)`` and ``r -= b[key]``. Effects are fitted once, in
order, with one shared penalty.

A whole penalty grid is fitted in one pass: effect tables hold one column
``b_k`` per penalty, and each aggregate carries one sum per penalty. Flat
columns keep the tables columnar on disk, which nested arrays would not.
The number of jobs and shuffles therefore does not depend on the grid, and
the fact table is never multiplied by it.

Effects whose keys have few values (the UTC day, the genre string) are
marked ``compact``. Once only compact effects remain, the residuals are summed
by each of their keys in one pass. What one compact effect takes from the next is
then summed from its small table, which goes to the rows, so rows are shuffled once.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.workspace import materialize, sent


@dataclass(frozen=True)
class Effect:
    """One additive term.

    ``unseen`` says what a key missing from the fit contributes when scoring:
    ``"null"`` makes the prediction null, ``"zero"`` adds 0. ``gated`` effects
    are switched off for keys whose raw-rating standard error exceeds the
    scoring cutoff. ``nullable`` keys match null to null.
    """

    column: str
    unseen: str = "null"
    gated: bool = False
    compact: bool = False
    nullable: bool = False


ITEM = Effect("item_id")
USER = Effect("user_id")
DAY = Effect("day", unseen="zero", compact=True)
GENRE = Effect("genres", unseen="zero", gated=True, compact=True, nullable=True)

ITEM_USER = (ITEM, USER)
FOUR_EFFECTS = (ITEM, USER, DAY, GENRE)


@dataclass
class EffectsFit:
    """A fitted model: the training mean and one effect table per key.

    Each table has the key column, ``n`` (training rows with that key),
    ``b_0 .. b_{K-1}`` (one effect per penalty in ``lams``) and, for gated
    effects, ``se``. The first effect's also has ``deviation``, its mean less
    ``mu``, from which joins work out all its penalties.
    """

    mu: float
    n: int
    lams: tuple[float, ...]
    effects: tuple[Effect, ...]
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, column: str, lam_index: int | None = 0) -> DataFrame:
        """Effect table of ``column``; with ``lam_index`` only that penalty's effect, as ``b``."""
        t = self.tables[column]
        if lam_index is None:
            return t
        keep = [c for c in t.columns if not c.startswith("b_") and c != "deviation"]
        return t.select(*keep, F.col(f"b_{lam_index}").alias("b"))

    def restrict(self, n_effects: int, lams: Sequence[float]) -> EffectsFit:
        """The first ``n_effects`` effects at the penalties ``lams``, each one of ``self.lams``.

        Effects are fitted in order and every penalty column independently, so
        this is the fit those effects and penalties would get on their own.
        """
        idx = [self.lams.index(float(lam)) for lam in lams]
        effects = self.effects[:n_effects]
        tables = {}
        for e in effects:
            t = self.tables[e.column]
            keep = [c for c in t.columns if not c.startswith("b_")]
            tables[e.column] = t.select(*keep, *[F.col(f"b_{i}").alias(f"b_{j}") for j, i in enumerate(idx)])
        return EffectsFit(self.mu, self.n, tuple(float(lam) for lam in lams), effects, tables)


def _key_cond(effect: Effect, alias: str) -> Column:
    if effect.nullable:
        return F.col(effect.column).eqNullSafe(F.col(alias))
    return F.col(effect.column) == F.col(alias)


def _attach(
    rows: DataFrame, fit: EffectsFit, effect: Effect, tag: str, lam_indexes: Sequence[int], with_se: bool = False
) -> tuple[DataFrame, dict[int, Column], list[str]]:
    """Left-join one effect onto ``rows``.

    Also returns the effect at each penalty in ``lam_indexes``, and the names of
    the columns added, to be dropped once it is used: two if the table has
    ``deviation``, else one per penalty; with ``with_se`` also ``_se{tag}``.
    """
    table = fit.tables[effect.column]
    if "deviation" in table.columns:
        names = {"deviation": f"_d{tag}", "n": f"_n{tag}"}
        values = {k: shrunk(F.col(f"_d{tag}"), F.col(f"_n{tag}"), fit.lams[k]) for k in lam_indexes}
    else:
        names = {f"b_{k}": f"_b{tag}_{k}" for k in lam_indexes}
        values = {k: F.col(f"_b{tag}_{k}") for k in lam_indexes}
    if with_se:
        names["se"] = f"_se{tag}"
    t = table.select(F.col(effect.column).alias(f"_k{tag}"), *[F.col(c).alias(name) for c, name in names.items()])
    t = F.broadcast(t) if effect.compact else t
    return rows.join(t, _key_cond(effect, f"_k{tag}"), "left").drop(f"_k{tag}"), values, list(names.values())


#: With more penalties, the sums of a key are wider than its rows.
NARROW = 4


def _shrunk(sums: list[Column], n: Column, lams: Sequence[float]) -> list[Column]:
    pairs = enumerate(zip(sums, lams, strict=True))
    return [(s / (n + F.lit(float(lam)))).alias(f"b_{k}") for k, (s, lam) in pairs]


def shrunk_mean(total: Column, n: Column, mu: float, lam: float) -> Column:
    """Deviation of a mean from ``mu``, shrunk by ``lam``.

    Sums of half stars are exact, so keys with equal ratings get equal values in
    whatever order their rows are added.
    """
    return shrunk(total / n - F.lit(mu), n, lam)


def shrunk(deviation: Column, n: Column, lam: float) -> Column:
    """A deviation seen in ``n`` rows, shrunk by ``lam``."""
    return deviation * (n / (n + F.lit(float(lam))))


def _fit_key(
    rows: DataFrame, effect: Effect, residuals: list[Column] | None, lams: Sequence[float], mu: float
) -> DataFrame:
    """Group rows by the effect's key and shrink the residual sums."""
    if residuals is None:
        agg = rows.groupBy(effect.column).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("_s"))
        means = [shrunk_mean(F.col("_s"), F.col("n"), mu, lam).alias(f"b_{k}") for k, lam in enumerate(lams)]
        return agg.select(effect.column, "n", (F.col("_s") / F.col("n") - F.lit(mu)).alias("deviation"), *means)
    rows = rows.repartition(effect.column) if len(lams) > NARROW else rows
    agg = rows.groupBy(effect.column).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(r).alias(f"_s{k}") for k, r in enumerate(residuals)],
    )
    sums = [F.col(f"_s{k}") for k in range(len(lams))]
    return agg.select(effect.column, "n", *_shrunk(sums, F.col("n"), lams))


def raw_se(train: DataFrame, effect: Effect) -> DataFrame:
    """Standard error of the raw rating per key: stddev_samp / sqrt(n), null for one row.

    Sums of half stars and of their squares are exact, so an error right at a cutoff is there in whatever order rows come.
    """
    n, total, squares = F.count(F.lit(1)), F.sum("rating"), F.sum(F.pow("rating", 2))
    se = F.sqrt(F.greatest(n * squares - total * total, F.lit(0.0)) / (n - 1)) / n
    return train.groupBy(effect.column).agg(F.when(n > 1, se).alias("se"))


def _with_se(table: DataFrame, se: DataFrame, effect: Effect) -> DataFrame:
    s = se.select(F.col(effect.column).alias("_kse"), "se")
    return table.join(s, _key_cond(effect, "_kse"), "left").drop("_kse")


def fit_effects(
    train: DataFrame,
    effects: Sequence[Effect],
    lams: Sequence[float],
    inputs: dict[str, DataFrame] | None = None,
    name: str = "effects",
    prefit: EffectsFit | None = None,
    se_tables: dict[str, DataFrame] | None = None,
) -> EffectsFit:
    """Fit ``effects`` in order on ``train`` for every penalty in ``lams``.

    ``train`` needs ``rating`` and every key column, with no null rating.
    ``inputs`` may give another row set for a non-compact effect (for instance
    user effects fitted on more rows); ``mu`` always comes from ``train``.
    ``prefit`` may hold the first effects already fitted on the same rows at
    the same penalties; only the remaining effects are then fitted.
    ``se_tables`` may give a gated effect's ``raw_se`` table of ``train``, which
    depends on neither the penalties nor the other effects and can be shared.
    Every effect table is written out, which keeps each plan short.
    """
    effects = tuple(effects)
    lams = tuple(float(x) for x in lams)
    inputs = inputs or {}
    known_se = se_tables or {}

    def se_table(e: Effect) -> DataFrame:
        given = known_se.get(e.column)
        return given if given is not None else raw_se(train, e)

    if prefit is not None:
        if prefit.lams != lams or effects[: len(prefit.effects)] != prefit.effects:
            raise ValueError("prefit must cover a prefix of the effects at the same penalties")
        fit = EffectsFit(mu=prefit.mu, n=prefit.n, lams=lams, effects=effects, tables=dict(prefit.tables))
    else:
        stats = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
        mu = float(stats["mu"]) if stats["mu"] is not None else 0.0
        fit = EffectsFit(mu=mu, n=int(stats["n"]), lams=lams, effects=effects)
    if fit.n == 0:
        raise ValueError("cannot fit effects on an empty training set")
    mu = fit.mu
    n_tail = 0
    for e in reversed(effects):
        if not e.compact:
            break
        n_tail += 1
    head, tail = effects[: len(effects) - n_tail], effects[len(effects) - n_tail :]
    keys = [e.column for e in effects]
    r0 = (F.col("rating") - F.lit(mu)).alias("_r0")

    fitted: list[Effect] = []

    def residual_rows(source: DataFrame) -> tuple[DataFrame, list[Column] | None]:
        if not fitted:
            return source.select(*keys, "rating", r0), None
        rows, added = source.select(*keys, r0), []
        res = [F.col("_r0")] * len(lams)
        # The first effect's table goes to the rows, so it is joined after they have been shuffled for the others.
        for j, prev in enumerate(fitted[1:] + fitted[:1]):
            if len(added) > 2:  # subtract what is joined, so that a row holds one effect's penalties at a time
                rows = rows.withColumns({f"_r{k}": r for k, r in enumerate(res)}).drop(*added)
                res, added = [F.col(f"_r{k}") for k in range(len(lams))], []
            rows, values, names = _attach(rows, fit, prev, str(j), range(len(lams)))
            res = [r - values[k] for k, r in enumerate(res)]
            added += names
        return rows, res

    for e in head:
        if e.column in fit.tables:
            fitted.append(e)
            continue
        rows, res = residual_rows(inputs.get(e.column, train))
        table = _fit_key(rows, e, res, lams, mu)
        if e.gated:
            table = _with_se(table, se_table(e), e)
        table = materialize(table, f"{name}_{e.column}")
        fit.tables[e.column] = table if fitted else sent(table)
        fitted.append(e)

    done: list[Effect] = [e for e in tail if e.column in fit.tables]
    missing = tail[len(done) :]
    if missing:
        rows, res = residual_rows(train)
        left = {f"_s{k}": r for k, r in enumerate(res or [F.col("_r0")] * len(lams))}
        columns = [e.column for e in missing]
        rows = rows.select(*columns, *[r.alias(c) for c, r in left.items()])
        size = F.count(F.lit(1)).alias("n")
        by_key = rows.groupingSets([[c] for c in columns], *columns).agg(
            size, *[F.sum(c).alias(c) for c in left], F.grouping_id().alias("_set")
        )
        sums = materialize(by_key, f"{name}_sums")
        for i, e in enumerate(missing):
            own = 2 ** len(missing) - 1 - 2 ** (len(missing) - 1 - i)  # one bit for each column that is not grouped by
            table, total = sums.where(F.col("_set") == own), [F.col(c) for c in left]
            if done:
                table = _less(table, train, fit, e, done)
                total = [t - F.col(f"_t{k}") for k, t in enumerate(total)]
            table = table.select(e.column, "n", *_shrunk(total, F.col("n"), lams))
            if e.gated:
                table = _with_se(table, se_table(e), e)
            fit.tables[e.column] = materialize(table, f"{name}_{e.column}")
            done.append(e)
    return fit


def _less(table: DataFrame, train: DataFrame, fit: EffectsFit, effect: Effect, done: Sequence[Effect]) -> DataFrame:
    """``table``, by the key of ``effect``, with the sums ``_t{k}`` of the compact effects ``done`` over the key's rows."""
    rows, taken = train.select(*{effect.column: 0, **{e.column: 0 for e in done}}), [F.lit(0.0)] * len(fit.lams)
    for j, prev in enumerate(done):
        rows, values, _ = _attach(rows, fit, prev, f"c{j}", range(len(fit.lams)))
        taken = [t + values[k] for k, t in enumerate(taken)]
    known = rows.groupBy(F.col(effect.column).alias("_kt")).agg(*[F.sum(t).alias(f"_t{k}") for k, t in enumerate(taken)])
    return table.join(known, _key_cond(effect, "_kt")).drop("_kt")


def save_fit(spark: SparkSession, fit: EffectsFit, path: str, max_se: float | None = None) -> None:
    """Write a fitted model below the new folder ``path``, for :func:`load_fit`.

    ``model`` holds the mean, the penalties and the genre cutoff ``max_se``,
    ``effects`` the terms in order, and ``effect_<column>`` each effect's table.
    ``model`` is written last: a folder without it is an unfinished save.
    """
    for e in fit.effects:
        fit.tables[e.column].write.parquet(f"{path}/effect_{e.column}")
    terms = [(i, e.column, e.unseen, e.gated, e.compact, e.nullable) for i, e in enumerate(fit.effects)]
    schema = "position int, column string, unseen string, gated boolean, compact boolean, nullable boolean"
    spark.createDataFrame(terms, schema).coalesce(1).write.parquet(f"{path}/effects")
    model = [(fit.mu, fit.n, list(fit.lams), max_se)]
    schema = "mu double, n bigint, lams array<double>, max_se double"
    spark.createDataFrame(model, schema).coalesce(1).write.parquet(f"{path}/model")


def load_fit(spark: SparkSession, path: str) -> tuple[EffectsFit, float | None]:
    """The model that :func:`save_fit` wrote to ``path`` and its genre cutoff."""
    model = spark.read.parquet(f"{path}/model").first()
    terms = spark.read.parquet(f"{path}/effects").orderBy("position").drop("position").collect()
    effects = tuple(Effect(**t.asDict()) for t in terms)
    tables = {e.column: spark.read.parquet(f"{path}/effect_{e.column}") for e in effects}
    tables[effects[0].column] = sent(tables[effects[0].column])
    return EffectsFit(model["mu"], model["n"], tuple(model["lams"]), effects, tables), model["max_se"]


@dataclass(frozen=True)
class ScoreConfig:
    """One scoring setting: which penalty of the fit, and the gate cutoff (None: no gate)."""

    lam_index: int = 0
    max_se: float | None = None


def predictions(
    fit: EffectsFit,
    rows: DataFrame,
    configs: Sequence[ScoreConfig],
    n_effects: int | None = None,
) -> DataFrame:
    """Add ``_pred{k}`` per config and ``_unscored`` to ``rows``.

    ``prediction = mu + sum of effects``. A key missing from the fit adds 0 for
    ``unseen="zero"`` effects and makes the prediction null otherwise; a gated
    effect adds 0 unless its ``se <= max_se``. Predictions are not clipped.
    Tables that go to the rows are joined first, so that rows are narrow when they are shuffled for the others.
    """
    effects = fit.effects[: n_effects if n_effects is not None else len(fit.effects)]
    effects = sorted(effects, key=lambda e: not e.compact and e != fit.effects[0])
    lam_indexes = sorted({cfg.lam_index for cfg in configs})
    out, added, missing = rows, [], F.lit(False)
    preds = [F.lit(fit.mu)] * len(configs)

    def summed() -> DataFrame:
        """``out`` with the sums so far in place of the joined effects."""
        return out.withColumns({"_unscored": missing, **{f"_pred{k}": p for k, p in enumerate(preds)}}).drop(*added)

    for j, e in enumerate(effects):
        if len(added) > 2:
            out, added, missing = summed(), [], F.col("_unscored")
            preds = [F.col(f"_pred{k}") for k in range(len(configs))]
        out, values, names = _attach(out, fit, e, f"p{j}", lam_indexes, with_se=e.gated)
        added += names
        if e.unseen == "null":
            missing = missing | values[lam_indexes[0]].isNull()
        for k, cfg in enumerate(configs):
            term = values[cfg.lam_index]
            if e.gated and cfg.max_se is not None:
                term = F.when(F.col(f"_sep{j}") <= F.lit(float(cfg.max_se)), term)
            if e.unseen == "zero" or e.gated:
                term = F.coalesce(term, F.lit(0.0))
            preds[k] = preds[k] + term
    preds = [F.when(~missing, p) for p in preds]
    return summed()


def error_sums(scored: DataFrame, n_configs: int, label: str = "rating", by: Sequence[str] = ()) -> DataFrame:
    """Rows, unscored rows and the squared-error sum per config (array ``sse``)."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_unscored")).alias("n_unscored"),
        F.array(*[F.sum(F.pow(F.col(label) - F.col(f"_pred{k}"), 2)) for k in range(n_configs)]).alias("sse"),
    ]
    if by:
        return scored.groupBy(*by).agg(*aggs)
    return scored.agg(*aggs)


def rmse_column(sse: Column, n: Column, n_unscored: Column) -> Column:
    """sqrt(sse / n), null when any row is unscored or there are no rows."""
    return F.when((n_unscored == 0) & (n > 0), F.sqrt(sse / n))


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``label``.

    Columns: ``rmse``, ``n`` and ``n_unscored`` (rows with a null prediction).
    The error is null when any row is unscored, never taken over the scored
    rows only.
    """
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(prediction).isNull()).alias("n_unscored"),
        F.sum(F.pow(F.col(label) - F.col(prediction), 2)).alias("_sse"),
    ]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return g.select(
        *by,
        rmse_column(F.col("_sse"), F.col("n"), F.col("n_unscored")).alias("rmse"),
        "n",
        "n_unscored",
    )


def score_grid(
    fit: EffectsFit,
    rows: DataFrame,
    configs: Sequence[ScoreConfig],
    n_effects: int | None = None,
) -> DataFrame:
    """One row per config: ``config`` index, ``rmse``, ``n`` and ``n_unscored``.

    All configs are scored in a single pass over ``rows``.
    """
    scored = predictions(fit, rows.select("rating", *[e.column for e in fit.effects]), configs, n_effects)
    sums = error_sums(scored, len(configs))
    return sums.select(
        "n", "n_unscored", F.posexplode("sse").alias("config", "sse")
    ).select(
        "config",
        rmse_column(F.col("sse"), F.col("n"), F.col("n_unscored")).alias("rmse"),
        "n",
        "n_unscored",
    )


_fit_lock = threading.Lock()
_fits: dict[tuple, list[EffectsFit]] = {}


def _common_prefix(a: Sequence[Effect], b: Sequence[Effect]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def shared_fit(
    scope: tuple,
    effects: Sequence[Effect],
    lams: Sequence[float],
    build: Callable[[EffectsFit | None], EffectsFit],
) -> EffectsFit:
    """A fit of ``effects`` at ``lams`` on the rows that ``scope`` names, reusing earlier fits.

    Fits made in the same ``scope`` (same application, input and training
    rows) are kept. If one covers the requested effects as a prefix and every
    requested penalty, its tables are projected and nothing is fitted.
    Otherwise the longest such prefix is handed to ``build`` as ``prefit`` and
    only the remaining effects are fitted.
    """
    effects = tuple(effects)
    lams = tuple(float(x) for x in lams)
    with _fit_lock:
        known = list(_fits.get(scope, ()))
    best_len, best = 0, None
    for f in known:
        if not set(lams) <= set(f.lams):
            continue
        p = _common_prefix(f.effects, effects)
        if p > best_len:
            best_len, best = p, f
    if best is not None and best_len == len(effects):
        return best.restrict(best_len, lams)
    fit = build(best.restrict(best_len, lams) if best is not None else None)
    with _fit_lock:
        _fits.setdefault(scope, []).append(fit)
    return fit
