"""LOESS trend: local quadratic regression on an evenly spaced grid.

For each grid point ``x0`` (``grid`` points from min to max x): ``h`` is the
``q``-th smallest ``|x - x0|`` with ``q = floor(span * n)``; ``u = (x - x0) / h``
and tricube weights ``(1 - |u|^3)^3`` for ``|u| < 1``. The fit is the
intercept of the weighted least-squares fit of y on ``1, u, u^2``, solved in
closed form (Cramer's rule) from weighted moment sums; it is null when the
system is singular, ``h`` is 0 or ``n < 3``.

The band is ``fit +/- 1.96 s ||l||``: ``l`` holds the fit's linear weights on
the points, ``s^2 = RSS / (n - enp)`` with residuals against the grid fit
interpolated to each point and ``enp = 3 / span``, the usual equivalent number
of parameters of a local quadratic.

The points are an aggregate (one row per distinct x, such as a mean price
per year), and every grid point needs the distance to each point of its
series, so the work is ``grid * n`` rows per series; series are independent
and spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.session import checked_broadcast, materialize, materialize_counted

SERIES = "_series"


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def loess(
    points: DataFrame,
    x: str,
    y: str,
    series: str | None = None,
    grid: int = 80,
    span: float = 0.75,
    z: float = 1.96,
) -> DataFrame:
    """``[series,] grid_index, x, fit, lower, upper`` for each grid point."""
    # The points are read by the pairs, the scale and the stats: materialise
    # them once so the table behind them is aggregated once.
    pts = materialize(
        points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
            (F.col(series) if series else F.lit(0)).alias(SERIES),
            F.col(x).cast("double").alias("_x"),
            F.col(y).cast("double").alias("_y"),
        )
    )
    stats = pts.groupBy(SERIES).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_min"), F.max("_x").alias("_max")
    ).withColumn("_q", F.floor(F.col("_n") * F.lit(span)).cast("long"))
    stats, n_series = materialize_counted(stats)
    step = (F.col("_max") - F.col("_min")) / F.lit(float(grid - 1))
    grid_pts = stats.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index")
    ).withColumn("_x0", F.col("_min") + F.col("grid_index") * step)

    # The grid has ``grid`` rows per series and is broadcast up to a checked
    # size, so the pairs are built where the points are, not in one task.
    pairs = pts.join(checked_broadcast(grid_pts, known_rows=n_series * grid), SERIES).withColumn("_d", F.abs(F.col("_x") - F.col("_x0")))
    by_grid = Window.partitionBy(SERIES, "grid_index")
    pairs = pairs.withColumn("_rank", F.row_number().over(by_grid.orderBy("_d")))
    pairs = pairs.withColumn("_h", F.max(F.when(F.col("_rank") == F.col("_q"), F.col("_d"))).over(by_grid))
    u = F.try_divide(F.col("_x") - F.col("_x0"), F.col("_h"))
    w = F.when(F.abs(u) < 1, F.pow(1 - F.pow(F.abs(u), 3), 3)).otherwise(F.lit(0.0))
    pairs = pairs.withColumn("_u", u).withColumn("_w", w)
    uu, ww, yy = F.col("_u"), F.col("_w"), F.col("_y")
    sums = pairs.groupBy(SERIES, "grid_index").agg(
        F.first("_x0").alias("x"),
        F.first("_n").alias("_n"),
        F.first("_h").alias("_h"),
        *[F.sum(ww * F.pow(uu, k)).alias(f"_s{k}") for k in range(5)],
        *[F.sum(ww * yy * F.pow(uu, k)).alias(f"_t{k}") for k in range(3)],
        *[F.sum(ww * ww * F.pow(uu, k)).alias(f"_w{k}") for k in range(5)],
    )
    s = [F.col(f"_s{k}") for k in range(5)]
    t = [F.col(f"_t{k}") for k in range(3)]
    det = _det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    det0 = _det3(t[0], s[1], s[2], t[1], s[2], s[3], t[2], s[3], s[4])
    scale = F.abs(s[0] * s[2] * s[4])
    solvable = (F.col("_n") >= 3) & (F.col("_h") > 0) & (F.abs(det) > F.lit(1e-12) * scale)
    fit = F.when(solvable, F.try_divide(det0, det))
    # First row of the inverse moment matrix (it is symmetric): cofactors / det.
    a0 = F.try_divide(s[2] * s[4] - s[3] * s[3], det)
    a1 = F.try_divide(-(s[1] * s[4] - s[2] * s[3]), det)
    a2 = F.try_divide(s[1] * s[3] - s[2] * s[2], det)
    wq = [F.col(f"_w{k}") for k in range(5)]
    norm2 = (
        a0 * a0 * wq[0]
        + 2 * a0 * a1 * wq[1]
        + (a1 * a1 + 2 * a0 * a2) * wq[2]
        + 2 * a1 * a2 * wq[3]
        + a2 * a2 * wq[4]
    )
    fitted, n_fitted = materialize_counted(sums.select(
        SERIES,
        F.col("grid_index").cast("int"),
        F.col("x").cast("double"),
        fit.alias("fit"),
        F.when(solvable, F.sqrt(F.greatest(norm2, F.lit(0.0)))).alias("_lnorm"),
    ))

    # Residual scale: the grid fit interpolated linearly to each point.
    left = fitted.select(SERIES, F.col("grid_index").alias("_i"), F.col("fit").alias("_f0"))
    right = fitted.select(SERIES, (F.col("grid_index") - 1).alias("_i"), F.col("fit").alias("_f1"))
    pos = F.try_divide(F.col("_x") - F.col("_min"), F.when(step > 0, step))
    located = pts.join(checked_broadcast(stats, known_rows=n_series), SERIES).withColumn(
        "_i", F.least(F.greatest(F.floor(pos), F.lit(0)), F.lit(grid - 2)).cast("int")
    ).withColumn("_t", F.coalesce(pos - F.col("_i"), F.lit(0.0)))
    located = located.withColumn("_i", F.coalesce(F.col("_i"), F.lit(0)))
    interp = located.join(checked_broadcast(left, known_rows=n_fitted), [SERIES, "_i"], "left").join(
        checked_broadcast(right, known_rows=n_fitted), [SERIES, "_i"], "left"
    )
    resid = F.col("_y") - (F.col("_f0") * (1 - F.col("_t")) + F.coalesce(F.col("_f1"), F.col("_f0")) * F.col("_t"))
    enp = 3.0 / span
    scale_s = interp.groupBy(SERIES).agg(
        F.sqrt(F.sum(F.pow(resid, 2)) / F.greatest(F.count(resid) - F.lit(enp), F.lit(1.0))).alias("_s")
    )
    half = F.coalesce(F.lit(z) * F.col("_s") * F.col("_lnorm"), F.lit(0.0))
    out = fitted.join(scale_s, SERIES, "left").select(
        *([F.col(SERIES).alias(series)] if series else []),
        "grid_index",
        "x",
        "fit",
        F.when(F.col("fit").isNotNull(), F.col("fit") - half).alias("lower"),
        F.when(F.col("fit").isNotNull(), F.col("fit") + half).alias("upper"),
    )
    return out
