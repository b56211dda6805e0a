"""Seeded, exact stratified holdouts and cold-start repair.

A holdout ``H(X, p, salt)`` cuts the target column at its quartiles, then holds
out, inside each band, the first ``ceil(p * band size)`` rows when rows are
ordered by ``md5(salt || ':' || key)`` and then ``key``. The order is a seeded
random permutation that does not depend on partitioning, so the split is
reproducible on any cluster.

Ranking a band with one window would put a whole band (a quarter of the data
or more) into one task. Instead rows are counted by a prefix of their hash (a
small, map-side-combined aggregate). A running count finds the one bucket per band
that holds the cut; only its rows are ranked, which gives the last held-out
(hash, key). Every row is then held out or kept by comparing it with that pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.columns import holdout_order_hash
from ratingkit.workspace import materialize, sent

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
# Rows per hash bucket that the boundary ranking aims at.
_TARGET_BUCKET_ROWS = 100_000


@dataclass(frozen=True)
class BandEdges:
    """Quantile edges of the target; ``interior`` are all but the least and greatest."""

    quantiles: tuple[float, ...]
    interior: tuple[float, ...]
    n: int


def quantile_edges(
    df: DataFrame, target: str = "rating", approx_accuracy: int | None = None
) -> BandEdges:
    """Quartiles of ``target`` (linear interpolation) and the distinct interior edges.

    Exact ``percentile`` keeps one counter per distinct value, which is cheap
    for ratings on a half-star scale. For a continuous target use
    :func:`exact_edges`, or pass ``approx_accuracy``: ``percentile_approx`` then bounds the rank error of
    each edge by ``n / approx_accuracy``.
    """
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    if approx_accuracy is None:
        agg = F.percentile(F.col(target), qs)
    else:
        agg = F.percentile_approx(F.col(target), qs, approx_accuracy)
    row = df.agg(agg.alias("q"), F.count(F.col(target)).alias("n")).first()
    if row is None or row["q"] is None:
        return BandEdges((), (), 0 if row is None else int(row["n"]))
    values = tuple(float(v) for v in row["q"])
    distinct = sorted(set(values))
    interior = tuple(distinct[1:-1]) if len(distinct) > 2 else ()
    return BandEdges(values, interior, int(row["n"]))


def exact_edges(df: DataFrame, target: str, bins: int = 4096) -> BandEdges:
    """Exact quartiles of a target with any number of distinct values.

    No task sorts or keeps the values. Each quartile lies at one or two ranks; every pass
    counts the values in ``bins`` equal steps of the range that still holds such a rank
    and goes on with the least and greatest value of the step it falls in. Passes are few, as
    each narrows all ranges about ``bins``-fold. Values are compared as doubles; nulls don't count.
    """
    x = F.col(target).cast("double")
    least, greatest, n = df.agg(F.min(x), F.max(x), F.count(x)).first()
    if not n:
        return BandEdges((), (), 0)
    places = [q * (n - 1) for q in QUARTILES]
    # For each wanted rank: the range that holds it and the number of values below that.
    held = {rank: (least, greatest, 0) for p in places for rank in (math.floor(p), math.ceil(p))}
    while ranges := sorted({(low, high) for low, high, _ in held.values() if low < high}):
        step = F.lit(None)
        for i, (low, high) in enumerate(ranges):
            inside = F.least(F.floor((x / 2 - low / 2) / (high / 2 - low / 2) * bins), F.lit(bins - 1))
            step = F.when(x.between(low, high), F.struct(F.lit(i).alias("range"), inside.alias("step"))).otherwise(step)
        counts = df.select(x.alias("x"), step.alias("at")).where("at is not null").groupBy("at")
        found = sorted((r["at"], r["low"], r["high"], r["n"]) for r in counts.agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("n")).collect())
        for rank, (low, high, below) in held.items():
            if low < high:
                for at, first, last, size in found:
                    if ranges[at["range"]] == (low, high):
                        if rank < below + size:
                            held[rank] = first, last, below
                            break
                        below += size
    values = []
    for place in places:
        a, b = held[math.floor(place)][0], held[math.ceil(place)][0]
        values.append(a + (b - a) * (place - math.floor(place)))
    return BandEdges(tuple(values), tuple(sorted(set(values))[1:-1]), n)


def band_of(target: str | Column, interior: tuple[float, ...]) -> Column:
    """Band number: how many interior edges lie strictly below the value."""
    t = F.col(target) if isinstance(target, str) else target
    band = F.lit(0)
    for edge in interior:
        band = band + F.when(t > F.lit(edge), 1).otherwise(0)
    return band.cast("int")


#: So many leading bytes of a hash tell nearly all rows apart.
LEADING_BYTES = 3


def order_bytes(salt: str, key: str) -> Column:
    """The 16 bytes of the salted MD5 that rows are ordered by."""
    return F.unhex(holdout_order_hash(salt, key))


def leading_bytes(salt: str, key: str) -> Column:
    """The first bytes of :func:`order_bytes`, to be stored with a row."""
    return F.substring(order_bytes(salt, key), 1, LEADING_BYTES)


def _prefix_len(n: int) -> int:
    if n <= _TARGET_BUCKET_ROWS:
        return 1
    return math.ceil(math.log(n / _TARGET_BUCKET_ROWS, 16))


def stratified_holdout(
    df: DataFrame,
    p: float,
    salt: str,
    target: str = "rating",
    key: str = "rating_id",
    held_col: str = "held_out",
    band_col: str = "band",
    edges: BandEdges | None = None,
    order: str | None = None,
) -> DataFrame:
    """Add ``band_col`` and boolean ``held_col`` to every row of ``df``.

    Per band exactly ``ceil(p * band size)`` rows are held out. ``p`` is taken
    as the decimal the caller wrote (0.1 is one tenth), so the quota is exact.
    ``key`` must be unique per row. ``order`` may name a column that already holds
    :func:`leading_bytes` of the salt and key; only rows near a cut are then hashed again.
    The cuts are found at once; marking the rows then takes no join.
    """
    if edges is None:
        edges = quantile_edges(df, target)
    plen = _prefix_len(edges.n)
    leading = F.col(order) if order else leading_bytes(salt, key)
    rows = df.withColumns({band_col: band_of(target, edges.interior), "_h": leading})
    rows = rows.withColumn("_bucket", F.substring(F.hex("_h"), 1, plen))

    share = F.lit(Decimal(repr(float(p))))
    buckets = rows.groupBy(band_col, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_band = Window.partitionBy(band_col)
    running = by_band.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_cnt").over(running), F.lit(0))
    quota = F.ceil(share * F.sum("_cnt").over(by_band)).cast("bigint")
    cut_buckets = (
        buckets.withColumns({"_take": quota - before})
        .where((F.col("_take") > 0) & (F.col("_take") <= F.col("_cnt")))
        .select(band_col, "_bucket", "_take")
    )
    # One bucket, and then one row, per band: at most as many rows as there are bands.
    boundary = rows.join(F.broadcast(cut_buckets), [band_col, "_bucket"]).select(band_col, "_take", "_h", order_bytes(salt, key).alias("_whole"), key)
    rank = F.row_number().over(Window.partitionBy(band_col).orderBy("_whole", key))
    # The last row held out, with those after it whose hashes begin alike.
    after = boundary.withColumn("_rank", rank).where(F.col("_rank") >= F.col("_take")).groupBy(band_col, "_take", "_h")
    after = after.agg(F.min("_rank").alias("_first"), F.collect_list(F.when(F.col("_rank") > F.col("_take"), F.col(key))).alias("_kept"))
    last, kept = F.lit(None), []
    for cut in after.where(F.col("_first") == F.col("_take")).collect():  # one row per band
        last = F.when(F.col(band_col) == cut[band_col], F.lit(cut["_h"])).otherwise(last)
        kept += cut["_kept"]
    held = F.coalesce(F.col("_h") <= last, F.lit(False))
    if kept:
        held = held & ~F.col(key).isin(kept)
    return rows.withColumn(held_col, held).select(*df.columns, band_col, held_col)


def unseen_in(
    holdout: DataFrame,
    rest: DataFrame,
    keys: tuple[str, ...] = ("item_id", "user_id"),
    reason_col: str = "reason",
) -> DataFrame:
    """Holdout rows with a key value that never occurs in ``rest``.

    ``reason_col`` names the first such key in ``keys`` order. Every row is
    checked against ``rest`` as it stands, before any row moves. Keys are
    counted with map-side combine, so a hot key costs one row per task. Only
    the few that no row of ``rest`` has are joined; they are written first, so that
    they go to the rows and no row moves for them.
    """
    flagged, reason = holdout, None
    for k in keys:
        both = holdout.select(k, F.lit(False).alias("_kept")).unionByName(rest.select(k, F.lit(True).alias("_kept")))
        unseen = both.groupBy(k).agg(F.bool_or("_kept").alias("_kept")).where(~F.col("_kept"))
        unseen = sent(materialize(unseen.select(k, F.lit(True).alias(f"_unseen_{k}")), f"unseen_{k}"))
        flagged = flagged.join(unseen, k, "left")
        cond = F.col(f"_unseen_{k}").isNotNull() | F.col(k).isNull()
        label = F.lit(k.removesuffix("_id"))
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return flagged.withColumn(reason_col, reason).drop(*[f"_unseen_{k}" for k in keys])


def repair_holdout(
    df: DataFrame,
    held_col: str = "held_out",
    keys: tuple[str, ...] = ("item_id", "user_id"),
) -> DataFrame:
    """Move held-out rows whose key is unseen among the kept rows back to them.

    One pass, as a data team runs it: every held-out row is checked against the
    kept rows before any moves. Returns ``df`` with ``held_col`` updated. The checked
    rows are written, so that using the result again checks nothing again.
    """
    held = df.where(F.col(held_col))
    rest = df.where(~F.col(held_col))
    checked = unseen_in(held, rest, keys, "_unseen").withColumn(held_col, F.col("_unseen").isNull())
    return rest.unionByName(materialize(checked.drop("_unseen"), "checked_holdout"))
