"""Local quadratic regression (LOESS) of a series at evenly spaced points.

At each evaluation point ``x0`` the bandwidth ``h`` is the distance to the
``floor(span * m)``-th nearest of the ``m`` points, the weights are tricube,
``w = (1 - |u|^3)^3`` with ``u = (t - x0) / h`` for ``|u| < 1``, and the fit is
the intercept of the weighted least-squares quadratic in ``u``. The 3 x 3
normal equations are built from weighted power sums and solved in closed form
(Cramer's rule), so everything stays in column expressions.

The band uses the fit's linear form ``fit = sum(l_i * y_i)``:
``se = sigma * sqrt(sum(l_i^2))`` with ``sigma^2`` the weighted mean squared
residual of the local fit, and ``lo, hi = fit -/+ 1.96 * se``.

The series is expected to be an aggregate (one point per day), so the
evaluation grid joined with the points has ``points * n_eval`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.959963984540054


def loess_curve(points: DataFrame, x: str, y: str, span: float = 0.75, n_eval: int = 80) -> DataFrame:
    """Columns ``idx int, x double, fit double, se double, lo double, hi double``.

    The range and size of the series are read first as three scalars; each
    point is then paired with the ``n_eval`` evaluation points.
    """
    spark = points.sparkSession
    schema = "idx int, x double, fit double, se double, lo double, hi double"
    pts = points.select(F.col(x).cast("double").alias("_t"), F.col(y).cast("double").alias("_y")).where(
        F.col("_t").isNotNull() & F.col("_y").isNotNull()
    )
    row = pts.agg(F.min("_t").alias("a"), F.max("_t").alias("b"), F.count(F.lit(1)).alias("m")).first()
    if row is None or not row["m"]:
        return spark.createDataFrame([], schema)
    t_min, t_max, m = float(row["a"]), float(row["b"]), int(row["m"])
    step = (t_max - t_min) / (n_eval - 1) if n_eval > 1 else 0.0
    x0 = F.lit(t_min) + F.col("idx").cast("double") * F.lit(step)
    pairs = (
        pts.select("_t", "_y", F.explode(F.sequence(F.lit(0), F.lit(n_eval - 1))).alias("idx"))
        .withColumn("x", x0)
        .withColumn("_d", F.abs(F.col("_t") - F.col("x")))
    )
    # With fewer than 1/span points no bandwidth exists and every fit is null.
    q = F.lit(int(span * m))
    nearest = Window.partitionBy("idx").orderBy("_d")
    bw = (
        pairs.withColumn("_r", F.row_number().over(nearest))
        .where(F.col("_r") == q)
        .select("idx", F.col("_d").alias("_h"))
    )
    u = F.try_divide(F.col("_t") - F.col("x"), F.col("_h"))
    w = F.when(F.abs(u) < 1, F.pow(1 - F.pow(F.abs(u), 3), 3)).otherwise(0.0)
    weighted = pairs.join(F.broadcast(bw), "idx", "left").withColumns({"_u": u}).withColumn("_w", w)
    uu = F.col("_u")
    sums = weighted.groupBy("idx", "x").agg(
        *[F.sum(F.col("_w") * F.pow(uu, k)).alias(f"S{k}") for k in range(5)],
        *[F.sum(F.col("_w") * F.pow(uu, k) * F.col("_y")).alias(f"T{k}") for k in range(3)],
        *[F.sum(F.pow(F.col("_w"), 2) * F.pow(uu, k)).alias(f"Q{k}") for k in range(5)],
        F.sum(F.col("_w") * F.pow(F.col("_y"), 2)).alias("Y2"),
    )
    S = [F.col(f"S{k}") for k in range(5)]
    T = [F.col(f"T{k}") for k in range(3)]
    Q = [F.col(f"Q{k}") for k in range(5)]
    # Normal matrix A = [[S0,S1,S2],[S1,S2,S3],[S2,S3,S4]] and its cofactors.
    c00 = S[2] * S[4] - S[3] * S[3]
    c01 = -(S[1] * S[4] - S[3] * S[2])
    c02 = S[1] * S[3] - S[2] * S[2]
    c11 = S[0] * S[4] - S[2] * S[2]
    c12 = -(S[0] * S[3] - S[2] * S[1])
    c22 = S[0] * S[2] - S[1] * S[1]
    det = S[0] * c00 + S[1] * c01 + S[2] * c02
    scale = F.greatest(F.abs(S[0]), F.abs(S[4]), F.lit(1e-300))
    ok = F.abs(det) > F.lit(1e-12) * F.pow(scale, 3)
    inv = {
        (0, 0): c00, (0, 1): c01, (0, 2): c02,
        (1, 0): c01, (1, 1): c11, (1, 2): c12,
        (2, 0): c02, (2, 1): c12, (2, 2): c22,
    }
    beta = [F.when(ok, (inv[(i, 0)] * T[0] + inv[(i, 1)] * T[1] + inv[(i, 2)] * T[2]) / det) for i in range(3)]
    l0 = [F.when(ok, inv[(0, j)] / det) for j in range(3)]
    # sum(l_i^2) = c' B c with B = sum(w^2 x x'), x = (1, u, u^2).
    sum_l2 = sum(l0[i] * l0[j] * Q[i + j] for i in range(3) for j in range(3))
    a_beta = [sum(S[i + j] * beta[j] for j in range(3)) for i in range(3)]
    rss = F.col("Y2") - 2 * sum(beta[i] * T[i] for i in range(3)) + sum(beta[i] * a_beta[i] for i in range(3))
    sigma2 = F.try_divide(F.greatest(rss, F.lit(0.0)), S[0])
    fitted = sums.select(
        F.col("idx").cast("int").alias("idx"),
        "x",
        beta[0].alias("fit"),
        F.sqrt(F.greatest(sigma2 * sum_l2, F.lit(0.0))).alias("se"),
    )
    return fitted.select(
        "idx",
        "x",
        "fit",
        F.when(F.col("fit").isNotNull(), F.col("se")).alias("se"),
        (F.col("fit") - F.lit(Z_95) * F.col("se")).alias("lo"),
        (F.col("fit") + F.lit(Z_95) * F.col("se")).alias("hi"),
    )
