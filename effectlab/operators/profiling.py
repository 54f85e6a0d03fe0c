"""Profiles of a sale table: shape, per-column summaries, group means,
distinct values and the one-point-per-price reduction used by box plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effectlab.functions.parsing import level_text
from effectlab.operators.ranking import QUARTILES, exact_quantiles
from effectlab.session import checked_broadcast, materialize_counted

# Approximate quantiles: Spark's percentile_approx keeps a sketch whose rank
# error is at most n / accuracy; 10,000 gives 0.01% of the rows.
APPROX_ACCURACY = 10_000


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats counted) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def head_rows(df: DataFrame, key: str = "sale_id", n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k, not a full sort)."""
    return df.orderBy(key).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-null values of a column."""
    return df.agg(F.count_distinct(F.col(column)).cast("long").alias(name))


def approx_distinct_count(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct count, relative std. dev. ``rsd``."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias(name))


def group_means(
    df: DataFrame,
    key: str,
    target: str = "sale_price",
    name: str = "mean_price",
    scale: float = 1.0,
    min_rows: int | None = None,
) -> DataFrame:
    """``key, n, <name>``: rows and mean target per level (null is a level).

    ``scale`` divides the mean (1e6 for millions). ``min_rows`` keeps only
    levels with at least that many rows (a HAVING filter).
    """
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(target) / F.lit(float(scale))).alias(name),
    )
    if min_rows is not None:
        out = out.where(F.col("n") >= min_rows)
    return out


def group_effects(df: DataFrame, key: str, mu: float | None, target: str = "sale_price") -> DataFrame:
    """``key, n, effect``: mean deviation of the target from ``mu`` per level."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(target) - F.lit(mu).cast("double")).alias("effect"),
    )


def keep_if_enough_groups(groups: DataFrame, min_groups: int) -> DataFrame:
    """All rows of a grouped table when it has at least ``min_groups`` rows,
    else none: a count filter applied to the number of groups."""
    groups, n = materialize_counted(groups)
    return groups if n >= min_groups else groups.limit(0)


def first_per_group(
    df: DataFrame,
    value: str,
    label: str,
    key: str = "sale_id",
    bound: float | None = None,
    scale: float = 1e6,
) -> DataFrame:
    """One row per distinct ``value``: ``value``, the value over ``scale`` as
    ``price_millions``, and ``label`` (as text) of the row with the smallest
    ``key`` at that value. Rows with ``value >= bound`` are left out.

    A 64-bit hash stands for a text label until the end. Spark can only hash-aggregate
    values of fixed width; with texts, every task would sort all its rows.
    """
    rows = df if bound is None else df.where(F.col(value) < F.lit(bound))
    text = isinstance(df.schema[label].dataType, T.StringType)
    code = F.when(F.col(label).isNotNull(), F.xxhash64(label)) if text else F.col(label)
    firsts = rows.groupBy(value).agg(F.min_by(code, F.col(key)).alias("_code"))
    if text:
        names = rows.where(F.col(label).isNotNull()).select(F.xxhash64(label).alias("_code"), F.col(label).alias("label")).distinct()
        names, n_names = materialize_counted(names)
        firsts = firsts.join(checked_broadcast(names, known_rows=n_names), "_code", "left")
    else:
        firsts = firsts.withColumn("label", level_text(F.col("_code")))
    return firsts.select(value, (F.col(value) / F.lit(scale)).alias("price_millions"), "label")


def _summary_long(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    kinds: dict[str, str] = {}
    exprs: list[Column] = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.DateType):
            kinds[c] = "date"
            v = F.unix_date(F.col(c)).cast("double")
        elif isinstance(dtype, T.NumericType):
            kinds[c] = "number"
            v = F.col(c).cast("double")
        else:
            kinds[c] = "text"
            v = F.lit(None).cast("double")
        exprs.append(F.struct(F.lit(c).alias("column"), v.alias("value")))
    long = df.select(F.inline(F.array(*exprs)))
    return long, kinds


def column_summary(df: DataFrame, columns: Sequence[str], approx: bool = False) -> DataFrame:
    """One row per column: ``kind`` (number, date, text), ``n``,
    ``n_missing``, and for numbers and dates ``min, q1, median, mean, q3,
    max`` over non-null values (dates as days since 1970-01-01).

    Quartiles are exact type-7 values, or with ``approx`` values within a
    rank error of 0.01% of the rows.
    """
    long, kinds = _summary_long(df, columns)

    def value(c: str) -> Column:
        if kinds[c] == "date":
            return F.unix_date(F.col(c)).cast("double")
        if kinds[c] == "number":
            return F.col(c).cast("double")
        return F.lit(None).cast("double")

    # Counts, nulls, min, mean and max of every column in one pass over the
    # wide table; only the quartiles need the (column, value) pairs.
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[
            agg
            for i, c in enumerate(columns)
            for agg in (
                F.count_if(F.col(c).isNull()).alias(f"_m{i}"),
                F.min(value(c)).alias(f"_lo{i}"),
                F.avg(value(c)).alias(f"_av{i}"),
                F.max(value(c)).alias(f"_hi{i}"),
            )
        ],
    )
    meta = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(kinds[c]).alias("kind"),
                        F.lit(i).alias("pos"),
                        F.col("_n").alias("n"),
                        F.col(f"_m{i}").alias("n_missing"),
                        F.col(f"_lo{i}").alias("min"),
                        F.col(f"_av{i}").alias("mean"),
                        F.col(f"_hi{i}").alias("max"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    if approx:
        pct = F.percentile_approx("value", [0.25, 0.5, 0.75], APPROX_ACCURACY)
        quart = long.where(F.col("value").isNotNull()).groupBy("column").agg(pct.alias("_q")).select(
            "column", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
        )
    else:
        quart = exact_quantiles(long, "value", QUARTILES, by=["column"]).drop("n")
    # The quartile table holds one row per profiled column, a bound known in advance.
    out = meta.join(F.broadcast(quart), "column", "left")
    stats = ["min", "q1", "median", "mean", "q3", "max"]
    return out.orderBy("pos").select(
        "column",
        "kind",
        F.col("n").cast("long"),
        F.col("n_missing").cast("long"),
        *[F.when(F.col("kind") != "text", F.col(s).cast("double")).alias(s) for s in stats],
    )
