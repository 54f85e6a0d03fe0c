"""Additive group-effect models, fitted in sequence with shrinkage.

For factors ``f1 .. fK`` in order, ``mu`` the training mean and ``lam >= 0``::

    b_k(v) = sum over training rows with f_k = v of (y - mu - b_1 - ... - b_(k-1))
             / (rows at v + lam)
    prediction = mu + b_1 + ... + b_K

A null level is a level and matches null. A level absent from training
contributes 0 (``unseen="zero"``, the formula's value with no rows) or makes
the prediction null (``unseen="null"``).

Predictions are constant within a *cell* (one combination of factor levels),
so training and validation rows are first reduced to cells holding ``n``,
``sum_y`` and ``m2`` (sum of squared deviations from the cell mean). The row
table is read once whatever the number of models or grid values. Fitting
reads only per-level and per-pair-of-levels sums of the cells; scoring and
RMSE run on validation cells. The lambda grid is a key column, so a sweep is
one plan of K grouped aggregations, not one per value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.functions.parsing import level_text
from effectlab.operators.joins import null_safe_join
from effectlab.session import materialize_counted

LAMBDA = "lambda"


def cells(rows: DataFrame, factors: Sequence[str], target: str = "sale_price") -> DataFrame:
    """Rows reduced to one row per combination of factor levels.

    ``n`` rows, ``sum_y`` and ``mean_y`` of the target, and ``m2``, the sum of
    squared deviations from the cell mean (stable, from ``var_pop``).
    """
    y = F.col(target)
    return rows.groupBy(*factors).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("sum_y"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("m2"),
    )


def with_grid(df: DataFrame, lambdas: Sequence[float]) -> DataFrame:
    """Each row once per grid value, with the value in column ``lambda``.

    The grid is a short parameter list, so this multiplies the (small) cell
    table by a fixed factor.
    """
    grid = F.array(*[F.lit(float(v)) for v in lambdas])
    return df.withColumn(LAMBDA, F.explode(grid))


@dataclass
class EffectFit:
    """A fitted model: ``mu``, the factor order and one effect table per
    factor with columns ``lambda``, the factor, ``n`` and ``effect``.
    ``rows`` holds an upper bound on each table's rows (its written count).
    A fit per group also has the group's columns ``by`` in each table."""

    mu: float
    factors: list[str]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    by: tuple[str, ...] = ()

    def effects(self) -> DataFrame:
        """Long table ``lambda, factor, level, n, effect``, level as text."""
        parts = [
            t.select(
                LAMBDA,
                F.lit(f).alias("factor"),
                level_text(F.col(f)).alias("level"),
                F.col("n").cast("long").alias("n"),
                F.col("effect"),
            )
            for f, t in self.tables.items()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def fit_effects(
    train_cells: DataFrame, factors: Sequence[str], lambdas: Sequence[float], mu: float, by: Sequence[str] = ()
) -> EffectFit:
    """Fit the sequential shrunk effects at every value of ``lambdas``, and in
    each group of the columns ``by`` (all groups in the same plan).

    The residual sum of factor ``k`` at level ``v`` is
    ``S(v) - mu N(v) - sum over earlier factors j and their levels u of
    C_kj(v, u) e_j(lambda, u)``, where ``N`` and ``S`` are the rows and price
    sum at ``v`` and ``C_kj`` counts training rows per pair of levels. So each
    effect table is one grouped sum over the level table (times the grid) and
    the pair tables joined to earlier effects: the work depends on the
    numbers of levels and level pairs, not on the number of level
    combinations. Each table is materialised with its row count, the bound
    used to broadcast it.
    """
    fit = EffectFit(mu=mu, factors=list(factors), by=tuple(by))
    for k, f in enumerate(factors):
        level = train_cells.groupBy(*by, f).agg(F.sum("n").alias("n"), F.sum("sum_y").alias("_s"))
        parts = [
            with_grid(level, lambdas).select(
                *by, LAMBDA, f, F.col("n").cast("long").alias("n"), (F.col("_s") - F.col("n") * F.lit(float(mu))).alias("_r")
            )
        ]
        for g in factors[:k]:
            pair = train_cells.groupBy(*by, f, g).agg(F.sum("n").alias("_c"))
            earlier = fit.tables[g].select(*by, LAMBDA, g, F.col("effect").alias("_e"))
            joined = null_safe_join(pair, earlier, [*by, g], how="inner", right_rows=fit.rows[g])
            parts.append(joined.select(*by, LAMBDA, f, F.lit(0).cast("long").alias("n"), (-F.col("_c") * F.col("_e")).alias("_r")))
        terms = parts[0]
        for extra in parts[1:]:
            terms = terms.unionByName(extra)
        table, rows = materialize_counted(
            terms.groupBy(*by, LAMBDA, f).agg(
                F.sum("n").alias("n"),
                (F.sum("_r") / (F.sum("n") + F.col(LAMBDA))).alias("effect"),
            )
        )
        fit.tables[f] = table
        fit.rows[f] = rows
    return fit


def score(
    df: DataFrame,
    fit: EffectFit,
    unseen: str = "zero",
    lambdas: Sequence[float] | None = None,
    steps: bool = False,
) -> DataFrame:
    """Add ``prediction`` and ``unseen`` (some level absent from training).

    ``df`` holds the factor columns (rows or cells). With ``lambdas`` every
    row is scored at each grid value and keeps a ``lambda`` column; without,
    the fit must hold a single lambda and no ``lambda`` column is added.
    With ``steps`` the array column ``steps`` is added too. It holds the prediction,
    whether a level was unseen and the fewest training rows at any level, after the
    mean alone, after the first factor, and so on.
    """
    if unseen not in ("zero", "null"):
        raise ValueError("unseen must be 'zero' or 'null'")
    single = lambdas is None
    if single:
        cur = df
    else:
        cur = with_grid(df, lambdas)
    pred: Column = F.lit(float(fit.mu))
    missing: Column = F.lit(False)
    least: Column = F.lit(None).cast("long")
    step = lambda: F.struct(pred.alias("prediction"), missing.alias("unseen"), least.alias("level_rows"))
    taken = [step()]
    for i, f in enumerate(fit.factors):
        e = f"_e{i}"
        rows = [F.col("n").alias(f"_n{i}")] if steps else []
        table = fit.tables[f]
        bound = fit.rows.get(f)
        if single:
            lookup = table.select(*fit.by, f, F.col("effect").alias(e), *rows)
            cur = null_safe_join(cur, lookup, [*fit.by, f], how="left", right_rows=bound)
        else:
            lookup = table.select(*fit.by, LAMBDA, f, F.col("effect").alias(e), *rows)
            cur = null_safe_join(cur, lookup, [*fit.by, LAMBDA, f], how="left", right_rows=bound)
        missing = missing | F.col(e).isNull()
        pred = pred + (F.coalesce(F.col(e), F.lit(0.0)) if unseen == "zero" else F.col(e))
        if steps:
            own = F.coalesce(f"_n{i}", F.lit(0))
            least = F.least(least, own)
            taken.append(step())
    if steps:
        cur = cur.withColumn("steps", F.array(*taken))
    temp = [f"_{x}{i}" for i in range(len(fit.factors)) for x in "en"]
    return cur.withColumn("prediction", pred).withColumn("unseen", missing).drop(*temp)


def nested_rmses(cell_table: DataFrame, fit: EffectFit, by: Sequence[str] = (), unseen: str = "zero") -> DataFrame:
    """``rmse_from_cells`` of the mean alone, of the mean and the first effect, and so
    on, from one chain of lookups. ``model`` is the number of effects."""
    scored = score(cell_table, fit, unseen=unseen, steps=True).drop("prediction", "unseen")
    each = scored.select("*", F.posexplode("steps").alias("model", "step")).select("*", "step.prediction", "step.unseen")
    return rmse_from_cells(each, by=[*by, "model"], unseen=unseen)


def rmse_from_cells(scored: DataFrame, by: Sequence[str] = (), unseen: str = "zero") -> DataFrame:
    """RMSE over the rows behind scored cells, per group of ``by``.

    ``sum((y - p)^2)`` over a cell is ``m2 + n (mean - p)^2``. Returns ``by``,
    ``rmse``, ``n`` and ``n_unseen``. With ``unseen="null"`` a group holding a
    row without prediction has a null RMSE, as a plain mean would give. So has a
    model without training rows, whose mean is NaN.
    """
    sse = F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean_y") - F.col("prediction"), 2))
    n = F.sum("n")
    n_unseen = F.sum(F.when(F.col("unseen"), F.col("n")).otherwise(0))
    rmse = F.sqrt(sse / n)
    if unseen == "null":
        rmse = F.when(F.sum(F.when(F.col("prediction").isNull(), 1).otherwise(0)) > 0, F.lit(None)).otherwise(
            F.sqrt(F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean_y") - F.col("prediction"), 2)) / n)
        )
    rmse = F.nullif(rmse.cast("double"), F.lit(float("nan")))
    return (
        scored.groupBy(*by)
        .agg(rmse.alias("rmse"), n.cast("long").alias("n"), n_unseen.cast("long").alias("n_unseen"))
    )
