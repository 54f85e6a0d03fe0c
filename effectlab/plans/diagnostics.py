"""Jobs that tell how far the effect models can be trusted: over ten folds instead of
one holdout, from month to month, and sale by sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.functions.parsing import level_text
from effectlab.operators.effects import LAMBDA, cells, fit_effects, nested_rmses, rmse_from_cells, score
from effectlab.operators.joins import null_safe_join
from effectlab.operators.ranking import running_totals
from effectlab.operators.split import deal_folds
from effectlab.plans import prepared as prep
from effectlab.schema import NESTED_FACTORS, SHRUNK_FACTORS
from effectlab.session import materialize, materialize_counted

FOLDS = 10
CENT = 0.01


def _from_a_cent(amount: Column) -> Column:
    """Amounts below one cent are rounding errors of sums and count as 0."""
    return F.when(F.abs(amount) < CENT, F.lit(0.0)).otherwise(amount)


def _centred(cell_table: DataFrame, means: DataFrame, by: str, groups: int) -> DataFrame:
    """Cells with prices relative to ``mu``, the mean price of their group."""
    joined = null_safe_join(cell_table, means.select(by, "mu"), [by], "inner", right_rows=groups)
    prices = {"sum_y": F.col("sum_y") - F.col("n") * F.col("mu"), "mean_y": F.col("mean_y") - F.col("mu")}
    return joined.withColumns(prices).drop("mu")


def cross_validated_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The RMSE of all six models on ten folds, each predicted from the other nine."""
    return cross_validate(prep.split_rows(spark, folder))


def cross_validate(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``cross_validated_comparison`` of any clean rows with ``stratum``.

    Rows shrink to cells by fold once; all folds, models and lambdas are fitted in the
    same plans. Prices are relative to the mean of each fold's training rows, so the
    models start from 0. The lambda of the shrunk model is the one that does best over
    all folds together.
    """
    own = materialize(cells(deal_folds(rows, folds), ["fold", *NESTED_FACTORS]))
    sizes = own.groupBy("fold").agg(F.sum("n").cast("long").alias("n"), F.sum("sum_y").alias("y"))
    all_folds = Window.partitionBy(F.lit(0))
    others = F.sum("n").over(all_folds) - F.col("n")
    mean = F.when(others > 0, (F.sum("y").over(all_folds) - F.col("y")) / F.nullif(others, F.lit(0)))
    means, n_means = materialize_counted(sizes.select("fold", "n", mean.alias("mu")))

    other = F.explode(F.array_except(F.sequence(F.lit(1), F.lit(folds)), F.array("fold"))).alias("fold")
    train = own.select(other, *NESTED_FACTORS, "n", "sum_y").groupBy("fold", *NESTED_FACTORS)
    train = train.agg(F.sum("n").alias("n"), F.sum("sum_y").alias("sum_y")).withColumn("mean_y", F.lit(None).cast("double"))
    train, own = (materialize(_centred(t, means, "fold", n_means)) for t in (train, own))

    nested = nested_rmses(own, fit_effects(train, NESTED_FACTORS, [0.0], 0.0, by=["fold"]), by=["fold"])
    nested = nested.select((F.col("model") + 1).alias("step"), "fold", F.lit(None).cast("double").alias(LAMBDA), "rmse")
    shrunk = fit_effects(train, SHRUNK_FACTORS, prep.LAMBDAS, 0.0, by=["fold"])
    curve = materialize(rmse_from_cells(score(own, shrunk, lambdas=prep.LAMBDAS), by=["fold", LAMBDA]))
    error = F.sum(F.col("n") * F.col("rmse") * F.col("rmse"))
    best = curve.groupBy(LAMBDA).agg(error.alias("e")).where("e IS NOT NULL").orderBy("e", LAMBDA).first()
    # Without a best lambda no fold has a score, whichever is shown.
    lam = best[LAMBDA] if best else None
    tuned = curve.where(F.col(LAMBDA) == F.lit(prep.LAMBDAS[0] if lam is None else lam))
    tuned = tuned.select(F.lit(6).alias("step"), "fold", F.lit(lam).cast("double").alias(LAMBDA), "rmse")
    return nested.unionByName(tuned).join(means.select("fold", "n"), "fold").select(F.col("step").cast("int"), "fold", "n", LAMBDA, "rmse")


def effect_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How much each level's price effect moves from month to month."""
    return monthly_effects(prep.training_rows(spark, folder))


def monthly_effects(rows: DataFrame) -> DataFrame:
    """``effect_stability`` of any clean rows; those without a date are left out.

    Each month has a model of its own, its mean price included, so a rise of all
    prices moves no effect. ``mean_move`` compares a month with the next one in which
    the level occurs.
    """
    dated = rows.where(F.col("sale_date").isNotNull()).withColumn("month", F.trunc("sale_date", "month"))
    monthly = materialize(cells(dated, ["month", *NESTED_FACTORS]))
    means, n_means = materialize_counted(monthly.groupBy("month").agg((F.sum("sum_y") / F.sum("n")).alias("mu")))
    fit = fit_effects(materialize(_centred(monthly, means, "month", n_means)), NESTED_FACTORS, [0.0], 0.0, by=["month"])
    found = None
    for factor, table in fit.tables.items():
        # At most one row for each month and level.
        following = F.lead("effect").over(Window.partitionBy(factor).orderBy("month"))
        moves = table.withColumn("move", F.abs(following - F.col("effect")))
        levels = moves.groupBy(factor).agg(
            F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_months"),
            _from_a_cent(F.avg("effect")).alias("mean_effect"), _from_a_cent(F.avg("move")).alias("mean_move"),
        )
        levels = levels.select(F.lit(factor).alias("factor"), level_text(F.col(factor)).alias("level"), "n", "n_months", "mean_effect", "mean_move")
        found = levels if found is None else found.unionByName(levels)
    return found


def error_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The validation sales by their share of the squared error of the unshrunk model."""
    return rank_errors(prep.models(spark, folder))


def rank_errors(models: prep.SalesModels) -> DataFrame:
    """``error_concentration`` of any fitted split: which few sales cause most of the
    error, and on how few training rows (at the rarest of its levels) each prediction
    rests. Shares are null if there is no error at all."""
    rows = score(models.validation.select("sale_id", "sale_price", *NESTED_FACTORS), models.nested_fit(), steps=True)
    error = _from_a_cent(F.col("sale_price") - F.col("prediction"))
    rows = rows.select("sale_id", error.alias("error"), F.element_at("steps", -1)["level_rows"].alias("min_level_rows"))
    rows = rows.withColumn("squared", F.col("error") * F.col("error"))
    ranked = running_totals(rows, [F.col("squared").desc(), F.col("sale_id").asc()], "squared")
    share = lambda c: F.when(F.col("total") > 0, F.col(c) / F.nullif("total", F.lit(0.0)))
    return ranked.select(
        "sale_id", "rank", "error", share("squared").alias("error_share"), share("running").alias("running_share"), "min_level_rows"
    )
