"""Exact order statistics without gathering a group into one task.

``exact_quantiles`` gives type-7 quantiles (linear interpolation between
order statistics, position ``(n - 1) p`` from 0), per group or overall:

1. Count rows per (group, value); partial aggregation collapses repeats
   map-side, so a hot value or group costs one row per task.
2. Range-partition the counts on (group, value) and materialise them with
   their partition number: each block is a contiguous, bounded slice, and a
   hot group spreads over many blocks.
3. Sum counts per (block, group): at most blocks + groups rows. A running
   sum over that small table gives each block's rank offset in its group.
4. A running sum inside each block, plus its offset, gives every distinct
   value its rank range ``[start, end)``; the values holding the two ranks
   around each quantile position are picked by a grouped conditional max.

``first_k_by_hash`` selects, per group, the ``k`` rows that come first in
``(hash, key)`` order — the same rows a window ``row_number() <= k`` would
select — by counting rows per hash-prefix bucket and ranking only the rows
of the one bucket that straddles the cut. The flag itself is a comparison with
the last row taken.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectlab.operators.joins import null_safe_join
from effectlab.session import materialize, shuffle_partitions

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def rank_ranges(df: DataFrame, value: str, by: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Distinct (group, value) with ``_cnt``, rank range ``_start``/``_end``
    (0-based, end exclusive) and the group's non-null count ``_n``."""
    by = list(by)
    n_blocks = blocks or shuffle_partitions(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    blocked = materialize(
        counts.repartitionByRange(n_blocks, *[F.col(c).asc_nulls_first() for c in [*by, value]]).withColumn(
            "_blk", F.spark_partition_id()
        )
    )
    totals = blocked.groupBy("_blk", *by).agg(F.sum("_cnt").alias("_blk_n"))
    before = F.sum("_blk_n").over(_window(by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    # At most (blocks + groups) rows, read from the materialised blocks.
    offsets = totals.select(
        "_blk",
        *by,
        F.coalesce(before, F.lit(0)).alias("_before"),
        F.sum("_blk_n").over(_window(by)).alias("_n"),
    )
    ranked = null_safe_join(blocked, offsets, ["_blk", *by], how="inner")
    within = F.sum("_cnt").over(
        Window.partitionBy("_blk", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranked.withColumn("_end", F.col("_before") + within).withColumn("_start", F.col("_end") - F.col("_cnt"))


def running_totals(df: DataFrame, order: Sequence[Column], value: str, blocks: int | None = None) -> DataFrame:
    """``df`` plus ``rank`` (from 1, without gaps), ``running`` (the sum of ``value`` up
    to the row) and ``total`` (over all rows), in the given order, which must be unique.

    Rows are range-partitioned; each block adds what the blocks before it hold. For
    values of 0 or more, ``running`` never falls and ends at ``total`` exactly.
    """
    n_blocks = blocks or shuffle_partitions(df.sparkSession)
    within = Window.partitionBy("_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = df.repartitionByRange(n_blocks, *order).withColumn("_blk", F.spark_partition_id())
    placed = materialize(placed)
    placed = placed.withColumns({"_rank": F.count(F.lit(1)).over(within), "_run": F.sum(value).over(within)})
    # One row for each block.
    blocked = placed.groupBy("_blk").agg(F.max("_rank").alias("_n"), F.max("_run").alias("_sum"))
    before, whole = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("_blk")
    offsets = blocked.select(
        "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ranks"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_sums"), F.sum("_sum").over(whole).alias("_total"),
    )
    offsets = offsets.withColumn("total", F.max("_total").over(Window.partitionBy(F.lit(0))))
    joined = null_safe_join(placed, offsets, ["_blk"], "inner", right_rows=n_blocks)
    return joined.withColumns({"rank": F.col("_ranks") + F.col("_rank"), "running": F.col("_sums") + F.col("_run")}).select(
        *df.columns, "rank", "running", "total"
    )


def _value_at(rank: Column, value: str) -> Column:
    return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col(value)))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    blocks: int | None = None,
) -> DataFrame:
    """Type-7 quantiles of ``value`` per group of ``by`` (or overall).

    Returns ``by`` columns, ``n`` (non-null values) and one double column per
    entry of ``probs``. Nulls are ignored; a group with only nulls is absent.
    """
    by = list(by)
    ranked = rank_ranges(df, value, by, blocks)
    n = F.col("_n")
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        pos = (n - 1).cast("double") * F.lit(float(p))
        aggs.append(_value_at(F.floor(pos), value).cast("double").alias(f"_{name}_lo"))
        aggs.append(_value_at(F.ceil(pos), value).cast("double").alias(f"_{name}_hi"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_{name}_frac"))
    out = ranked.groupBy(*by).agg(*aggs)
    cols = [*by, F.col("n").cast("long").alias("n")]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return out.select(*cols)


def hash_bucket_digits(n_rows: int) -> int:
    """Hex digits of hash prefix for ``n_rows`` rows in a group.

    About ``sqrt(n)`` buckets of about ``sqrt(n)`` rows: the running count
    over buckets and the ranking inside the cut bucket then both stay near
    ``sqrt(n)`` rows per group (160,000 at 2.5e10 rows).
    """
    if n_rows <= 1:
        return 1
    return max(1, min(12, math.ceil(math.log(n_rows, 16) / 2)))


def first_k_by_hash(
    df: DataFrame,
    group: str,
    hash_col: str,
    key: str,
    flag: str,
    digits: int,
    k: Mapping[object, int] | None = None,
    fraction: float | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row is among the first ``k[group]`` rows of its
    group in ``(hash_col, key)`` order, or with ``fraction`` the first
    ``ceil(fraction * group size)`` rows (the product in double precision).

    ``hash_col`` must be lower-case hex text, uniform over its prefix (such as
    an MD5), so the buckets of its first ``digits`` hex digits are balanced.
    ``key`` must be unique. ``k`` maps each group value to its count and is
    small (one entry per group); the group sizes for ``fraction`` come from
    the same bucket counts, so no extra pass is needed.

    Rows are counted per (group, bucket); the running count finds the bucket
    that holds each group's cut, and only the rows of that bucket are ranked. The
    last row taken in each group reaches the driver, and every row is compared with
    it. No full table is shuffled, joined or rewritten.
    """
    bucket = F.conv(F.substr(F.col(hash_col), F.lit(1), F.lit(digits)), 16, 10).cast("long")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    if fraction is not None:
        size = F.sum("_cnt").over(Window.partitionBy(group))
        k_expr = F.ceil(F.lit(float(fraction)) * size)
    else:
        k_expr = F.lit(0)
        for g, kg in (k or {}).items():
            k_expr = F.when(F.col(group) == F.lit(g), F.lit(int(kg))).otherwise(k_expr)
    cum = F.sum("_cnt").over(Window.partitionBy(group).orderBy("_bucket"))
    # The bucket where the running count first reaches k, and how many of its
    # rows are still needed: one row per group.
    cuts = (
        counts.withColumn("_k", k_expr)
        .withColumn("_cum", cum)
        .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_cnt") < F.col("_k")))
        .select(group, F.col("_bucket").alias("_cut"), (F.col("_k") - (F.col("_cum") - F.col("_cnt"))).alias("_take"))
        .collect()
    )
    cut_bucket = F.lit(-1).cast("long")
    take = F.lit(0)
    for row in cuts:
        is_g = F.col(group) == F.lit(row[group])
        cut_bucket = F.when(is_g, F.lit(int(row["_cut"]))).otherwise(cut_bucket)
        take = F.when(is_g, F.lit(int(row["_take"]))).otherwise(take)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(hash_col, key))
    # The last row taken in each group; a row is among the first k if it isn't after it.
    last = tagged.where(F.col("_bucket") == cut_bucket).withColumn("_rank", rank).where(F.col("_rank") == take)
    picked = F.lit(False)
    for row in last.select(group, hash_col, key).collect():
        up_to = (F.col(hash_col) < row[hash_col]) | ((F.col(hash_col) == row[hash_col]) & (F.col(key) <= row[key]))
        picked = F.when(F.col(group) == F.lit(row[group]), up_to).otherwise(picked)
    return df.withColumn(flag, picked)
