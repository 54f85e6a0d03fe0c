"""Histograms with bins centred on multiples of the width.

A value ``x`` falls in bin ``j = ceil(x / w - 0.5)``, the right-closed
interval ``(w j - w/2, w j + w/2]`` with centre ``w j``. Every index from the
smallest to the largest occupied one is returned, empty bins with count 0.
Counting is a partial + final hash aggregate, written once; only the
occupied-range bounds (two numbers) go to the driver to lay out the empty bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.operators.joins import null_safe_join
from effectlab.session import materialize, materialize_counted


def bin_index(x: F.Column, width: float) -> F.Column:
    """Index of the right-closed bin of ``width`` centred on ``width * index``."""
    return F.ceil(x / F.lit(float(width)) - F.lit(0.5)).cast("long")


def _layout(counts: DataFrame, width: float, facet: str | None) -> DataFrame:
    counts, n_counts = materialize_counted(counts)
    bounds = counts.agg(F.min("bin_index").alias("lo"), F.max("bin_index").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        cols = ([facet] if facet else []) + ["bin_index", "bin_center", "count"]
        return counts.limit(0).select(*[c if c != "bin_center" else F.lit(0.0).alias(c) for c in cols])
    bins = F.explode(F.sequence(F.lit(int(bounds["lo"])), F.lit(int(bounds["hi"])))).alias("bin_index")
    keys = [facet] if facet else []
    if facet:
        # One row per facet and bin of the shared range.
        grid = counts.select(facet).distinct().select(facet, bins)
    else:
        grid = counts.sparkSession.range(1).select(bins)
    filled = null_safe_join(grid, counts, [*keys, "bin_index"], how="left", right_rows=n_counts)
    return filled.select(
        *keys,
        F.col("bin_index").cast("long"),
        (F.col("bin_index") * F.lit(float(width))).cast("double").alias("bin_center"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def histogram_width(df: DataFrame, x: F.Column | str, width: float, facet: str | None = None) -> DataFrame:
    """Counts per centred bin of ``width``; with ``facet``, one histogram per
    facet value (null is a facet) on the bin range shared by all facets."""
    xcol = F.col(x) if isinstance(x, str) else x
    keys = [facet] if facet else []
    counts = (
        df.where(xcol.isNotNull())
        .groupBy(*keys, bin_index(xcol, width).alias("bin_index"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _layout(counts, width, facet)


def histogram_bins(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Histogram of a (small) table of values in ``bins`` bins.

    The width is ``(max - min) / (bins - 1)``, so the extreme values sit on
    bin centres. When all values are equal (or there is a single bin) the
    result is one row with index 0, centre equal to the value and the count
    of values.
    """
    values = materialize(values)
    v = F.col(column)
    stats = values.where(v.isNotNull()).agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return values.limit(0).select(
            F.lit(0).cast("long").alias("bin_index"), F.lit(0.0).alias("bin_center"), F.lit(0).cast("long").alias("count")
        )
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if hi == lo or bins <= 1:
        return values.sparkSession.createDataFrame(
            [(0, lo, int(stats["n"]))], "bin_index bigint, bin_center double, count bigint"
        )
    return histogram_width(values, column, (hi - lo) / (bins - 1))
