"""Model evaluation: RMSE tables, the best lambda, leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectlab.functions.parsing import round_half_up


def best_lambda(curve: DataFrame, lam: str = "lambda", metric: str = "rmse") -> DataFrame:
    """The grid row with the smallest non-null metric; ties go to the smaller
    lambda. No row when every metric is null."""
    return curve.where(F.col(metric).isNotNull()).orderBy(F.col(metric), F.col(lam)).limit(1).select(lam, metric)


def improvement_pct(rmse_col: Column, base_col: Column) -> Column:
    """Percent RMSE gain over the baseline, to 2 decimals; null when either
    is null or the baseline is 0."""
    ratio = F.when(base_col != 0, rmse_col / base_col)
    return round_half_up((F.lit(1.0) - ratio) * 100, 2)


def leaderboard(spark: SparkSession, methods: Sequence[tuple[int, str, float | None]], with_improvement: bool = True) -> DataFrame:
    """Rows ``step, method, rmse`` (and ``improvement_pct`` against step 1).

    ``methods`` holds one already computed RMSE per model, so this is a
    handful of rows built from scalars.
    """
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField("method", T.StringType()),
            T.StructField("rmse", T.DoubleType()),
        ]
    )
    rows = [(int(s), str(m), None if r is None else float(r)) for s, m, r in methods]
    board = spark.createDataFrame(rows, schema)
    if not with_improvement:
        return board
    base = next((r for s, _, r in rows if s == 1), None)
    base_col = F.lit(base).cast("double")
    return board.withColumn("improvement_pct", improvement_pct(F.col("rmse"), base_col))
