"""Box-plot statistics per group, exact or approximate.

Quartiles by linear interpolation (type 7); ``iqr = q3 - q1``; the lower
whisker is the smaller of ``q1`` and the smallest value at or above
``q1 - 1.5 iqr``, the upper whisker the larger of ``q3`` and the largest value
at or below ``q3 + 1.5 iqr``. A value is an outlier when it lies beyond a
whisker, which is the same as lying beyond its fence: no value sits between a
fence and its whisker.

Quartiles come from ``exact_quantiles`` (no group is gathered into one
task) or ``percentile_approx``; whiskers and outlier counts are one grouped
aggregation over the points joined to their group's fences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.operators.joins import null_safe_join
from effectlab.operators.profiling import APPROX_ACCURACY
from effectlab.operators.ranking import QUARTILES, exact_quantiles
from effectlab.session import materialize, materialize_counted


def _quartiles(points: DataFrame, group: str, value: str, approx: bool) -> DataFrame:
    if not approx:
        return exact_quantiles(points, value, QUARTILES, by=[group])
    pct = F.percentile_approx(value, [0.25, 0.5, 0.75], APPROX_ACCURACY)
    return (
        points.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
        .select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def fences(points: DataFrame, group: str, value: str, approx: bool = False) -> DataFrame:
    """Per group: ``n, q1, median, q3`` and the fences ``_lo_fence, _hi_fence``."""
    q = _quartiles(points, group, value, approx)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("_lo_fence", F.col("q1") - F.lit(1.5) * iqr).withColumn(
        "_hi_fence", F.col("q3") + F.lit(1.5) * iqr
    )


def boxplot_stats(points: DataFrame, group: str = "label", value: str = "price_millions", approx: bool = False) -> DataFrame:
    """``group, n, q1, median, q3, lower, upper, n_outliers`` per group.

    The points are read twice (quartiles, whiskers), so they are
    materialised once first.
    """
    points = materialize(points.select(group, value))
    f, n_groups = materialize_counted(fences(points, group, value, approx))
    v = F.col(value)
    joined = null_safe_join(points, f, [group], how="inner", right_rows=n_groups)
    agg = joined.groupBy(group).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.least(F.first("q1"), F.min(F.when(v >= F.col("_lo_fence"), v))).alias("lower"),
        F.greatest(F.first("q3"), F.max(F.when(v <= F.col("_hi_fence"), v))).alias("upper"),
        F.count_if((v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))).alias("n_outliers"),
    )
    return agg.select(
        group,
        F.col("n").cast("long"),
        *[F.col(c).cast("double") for c in ("q1", "median", "q3", "lower", "upper")],
        F.col("n_outliers").cast("long"),
    )


def boxplot_outliers(points: DataFrame, group: str = "label", value: str = "price_millions", approx: bool = False) -> DataFrame:
    """The points beyond their group's whiskers, with the point columns."""
    points = materialize(points)
    f, n_groups = materialize_counted(fences(points, group, value, approx).select(group, "_lo_fence", "_hi_fence"))
    v = F.col(value)
    return (
        null_safe_join(points, f, [group], how="inner", right_rows=n_groups)
        .where((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")))
        .select(*points.columns)
    )
