"""Fixed-count histograms of one numeric column.

With ``bins`` bins over the range of x, the width is ``w = (max - min) / (bins - 1)``
and bins are centred on multiples of w, closed on the right: a value falls in
bin ``k = ceil(round(x / w - 0.5, 9))`` with edges ``(k - 0.5) * w`` and
``(k + 0.5) * w``. Every bin between the least and greatest occupied one is
emitted, empty ones with ``n = 0``. When all values are equal there is one bin,
0, with ``lo = hi = x``.

The counting is one map-side-combined aggregate over the values; the range of
bins comes from a one-row summary, so nothing but bin counts reaches a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(x: Column, w: float) -> Column:
    if w <= 0:
        return F.lit(0)
    return F.ceil(F.round(x / F.lit(w) - F.lit(0.5), 9)).cast("int")


def histogram(values: DataFrame, x: str | Column, bins: int) -> DataFrame:
    """Columns ``bin int, lo double, hi double, n bigint``; no rows for no values.

    The range is read first as two scalars; the counting is then a single
    grouped aggregate with map-side combine.
    """
    if bins < 2:
        raise ValueError("bins must be at least 2")
    spark = values.sparkSession
    xcol = F.col(x) if isinstance(x, str) else x
    v = values.select(xcol.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    row = v.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    schema = "bin int, lo double, hi double, n bigint"
    if row is None or row["lo"] is None:
        return spark.createDataFrame([], schema)
    x_min, x_max = float(row["lo"]), float(row["hi"])
    w = (x_max - x_min) / (bins - 1)
    counts = v.groupBy(_bin(F.col("_x"), w).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1).select(
        F.explode(F.sequence(_bin(F.lit(x_min), w), _bin(F.lit(x_max), w))).alias("bin")
    )
    if w > 0:
        lo = (F.col("bin") - 0.5) * F.lit(w)
        hi = (F.col("bin") + 0.5) * F.lit(w)
    else:
        lo = hi = F.lit(x_min)
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        lo.cast("double").alias("lo"),
        hi.cast("double").alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
