"""Seeded, exactly sized, stratified holdout.

The target is cut at its distinct quartiles (type 7) that lie above its
minimum; ``stratum`` is 1 plus the number of cut points strictly below the
value, so strata are right-closed and the minimum sits in stratum 1. In each
stratum of ``n`` rows the first ``ceil(fraction * n)`` rows in the order of
``md5('<seed>:<key>')`` then ``key`` are the holdout.

The order is a keyed hash, not a random draw, so the split does not depend
on partitioning, task retries or the cluster size, and a rerun gives the same
rows. The quartiles come from ``exact_quantiles`` and the first-k selection
from ``first_k_by_hash``: no step sorts a whole stratum in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.operators.joins import null_safe_join
from effectlab.operators.ranking import exact_quantiles, first_k_by_hash, hash_bucket_digits


def cut_points(df: DataFrame, target: str) -> tuple[list[float], int]:
    """Distinct quartiles of ``target`` that are greater than its minimum,
    and the number of non-null values."""
    q = exact_quantiles(df, target, {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    if q is None or q["low"] is None:
        return [], 0
    low = q["low"]
    return sorted({q[name] for name in ("q1", "median", "q3") if q[name] > low}), int(q["n"])


def stratum_of(target: str, cuts: list[float]) -> F.Column:
    """1 + the number of cut points strictly below the target value."""
    expr = F.lit(1)
    for c in cuts:
        expr = expr + F.when(F.col(target) > F.lit(c), 1).otherwise(0)
    return expr.cast("int")


def stratified_split(
    df: DataFrame,
    target: str = "sale_price",
    key: str = "sale_id",
    fraction: float = 0.1,
    seed: int = 1,
    flag: str = "is_validation",
) -> DataFrame:
    """``df`` plus ``stratum`` and the boolean ``flag`` marking the holdout.

    ``df`` should be materialised: it is read for the quartiles, the stratum
    counts and the labelling. ``key`` must be unique and non-null. The result
    is a projection of ``df``, so it need not be written again.
    """
    cuts, n = cut_points(df, target)
    strata = df.withColumn("stratum", stratum_of(target, cuts)).withColumn(
        "_hash", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    )
    digits = hash_bucket_digits(n)
    return first_k_by_hash(strata, "stratum", "_hash", key, flag, digits, fraction=fraction).drop("_hash")


def deal_folds(df: DataFrame, folds: int, group: str = "stratum", key: str = "sale_id", seed: int = 1) -> DataFrame:
    """``df`` plus ``fold``: the rows of each group, in the order of the holdout, go to
    folds 1 to ``folds`` in turn, starting with 1 in every group.

    A row's place is the number of rows in earlier hash buckets plus its place in its
    own, so no task sorts a whole group.
    """
    n = df.count()
    tagged = df.withColumn("_hash", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
    tagged = tagged.withColumn("_bucket", F.substr("_hash", F.lit(1), F.lit(hash_bucket_digits(n))))
    counts = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("_hash", key))
    placed = null_safe_join(tagged.withColumn("_place", place), before, [group, "_bucket"], "inner")
    fold = (F.pmod(F.col("_before") + F.col("_place") - 1, F.lit(folds)) + 1).cast("int")
    return placed.withColumn("fold", fold).drop("_hash", "_bucket", "_place", "_before")
