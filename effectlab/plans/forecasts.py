"""Jobs that put the tuned effect model to use: prices for sales recorded without
one, a test on months to come, and the gain from further factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.functions.parsing import level_text
from effectlab.operators.cleaning import clean_sales
from effectlab.operators.effects import LAMBDA, cells, fit_effects, rmse_from_cells, score
from effectlab.operators.evaluation import improvement_pct
from effectlab.operators.joins import null_safe_join
from effectlab.plans import prepared as prep
from effectlab.schema import SHRUNK_FACTORS
from effectlab.session import materialize, materialize_counted
from effectlab.sources.tables import sale_records

# Clean columns that the tuned model doesn't use.
FURTHER_FACTORS = ["residential", "year_built", "tax_class", "building_class", "year_month"]


def estimate_missing_prices(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Estimate a price for every sale recorded without a real one.

    The tuned model is fitted on all clean sales, holdout included. Its mean price
    (``model_mean``), effects (``model_effects``) and the ``estimates`` are written,
    replacing earlier output; the estimates are returned, read back. Without a tuned
    model they are null.
    """
    out = out_dir or prep.job_folder(spark, "estimate_missing_prices", folder)
    models = prep.models(spark, folder)
    best = models.best()
    lam = best[0] if best else 0.0
    known = models.train_cells().unionByName(models.validation_cells())
    total = known.agg(F.sum("sum_y").alias("y"), F.sum("n").alias("n")).first()
    mean = total["y"] / total["n"] if total["n"] else None
    fit = fit_effects(known, SHRUNK_FACTORS, [lam], float("nan") if mean is None else mean)
    row = (mean, best[0] if best else None, total["n"] or 0)
    spark.createDataFrame([row], "mean_price double, lambda double, n bigint").write.mode("overwrite").parquet(f"{out}/model_mean")
    fit.effects().drop(LAMBDA).write.mode("overwrite").parquet(f"{out}/model_effects")

    unpriced = clean_sales(sale_records(spark, folder), price_rule="missing").select("sale_id", *SHRUNK_FACTORS)
    estimate = F.col("prediction") if best else F.lit(None).cast("double")
    estimates = score(unpriced, fit).select("sale_id", estimate.alias("estimate"), "unseen")
    estimates.write.mode("overwrite").parquet(f"{out}/estimates")
    return spark.read.parquet(f"{out}/estimates")


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the model, tuned and fitted on past months only, predicts the next.

    One row for each month from the third on. Its lambda did best on the month
    before, with a model of the months before that.
    """
    return backtest(prep.clean_rows(spark, folder))


def backtest(rows: DataFrame) -> DataFrame:
    """``monthly_backtest`` of any clean rows.

    Rows shrink to cells by month first. For each month but the first, the model of
    all earlier months is scored at every lambda, all months in one plan. That curve
    serves twice: its lowest point tunes the following month, and its value at the
    lambda tuned a month earlier is the result. Prices are centred on each model's
    own mean, so predicting 0 is the naive forecast.
    """
    dated = rows.where(F.col("sale_date").isNotNull())
    monthly = materialize(cells(dated.withColumn("month", F.trunc("sale_date", "month")), ["month", "year_month", *SHRUNK_FACTORS]))
    # One row for each calendar month.
    by_time = Window.orderBy("month")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    months = monthly.groupBy("month", "year_month").agg(F.sum("n").alias("rows"), F.sum("sum_y").alias("total"))
    months, n_months = materialize_counted(
        months.select(
            "month", "year_month", F.row_number().over(by_time).alias("fold"),
            F.sum("rows").over(before).alias("n_train"), (F.sum("total").over(before) / F.sum("rows").over(before)).alias("mu"),
        )
    )
    placed = null_safe_join(monthly.drop("year_month"), months.select("month", F.col("fold").alias("place")), ["month"], "inner", right_rows=n_months)
    later = placed.withColumn("fold", F.explode(F.when(F.col("place") < n_months, F.sequence(F.col("place") + 1, F.lit(n_months)))))
    centred = (F.col("sum_y") - F.col("n") * F.col("mu")).alias("sum_y")
    means = months.where("fold > 1").select("fold", "mu")
    past = null_safe_join(later, means, ["fold"], "inner", right_rows=n_months).select("fold", *SHRUNK_FACTORS, "n", centred)
    past = materialize(past.groupBy("fold", *SHRUNK_FACTORS).agg(F.sum("n").alias("n"), F.sum("sum_y").alias("sum_y")))
    fit = fit_effects(past, SHRUNK_FACTORS, prep.LAMBDAS, 0.0, by=["fold"])

    own = null_safe_join(placed.withColumn("fold", F.col("place")), means, ["fold"], "inner", right_rows=n_months)
    own = materialize(own.select("fold", *SHRUNK_FACTORS, "n", "m2", (F.col("mean_y") - F.col("mu")).alias("mean_y")))
    curve = materialize(rmse_from_cells(score(own, fit, lambdas=prep.LAMBDAS), by=["fold", LAMBDA]))
    tuned = curve.groupBy((F.col("fold") + 1).alias("fold")).agg(F.min(F.struct("rmse", LAMBDA))[LAMBDA].alias(LAMBDA))
    naive = rmse_from_cells(own.withColumns({"prediction": F.lit(0.0), "unseen": F.lit(False)}), by=["fold"])
    naive = naive.select("fold", F.col("rmse").alias("naive_rmse"))
    return months.join(curve.join(tuned, ["fold", LAMBDA]), "fold").join(naive, "fold").select(
        "year_month", F.col("n_train").cast("long").alias("n_train"), "n", LAMBDA, "naive_rmse", "rmse"
    )


def further_factor_gain(spark: SparkSession, folder: str) -> DataFrame:
    """What each unused sale column would add to the tuned model as a fifth effect:
    the validation RMSE with it and the improvement in percent."""
    models = prep.models(spark, folder)
    best = models.best()
    lam, base = best or (0.0, None)

    def levels(rows: DataFrame) -> DataFrame:
        """Residuals of the tuned model by candidate and level."""
        each = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), level_text(F.col(f)).alias("level")) for f in FURTHER_FACTORS)))
        found = prep.tuned_scores(rows, models).select((F.col("sale_price") - F.col("prediction")).alias("residual"), each.alias("x"))
        return cells(found.select("x.*", "residual"), ["factor", "level"], "residual")

    effects, n_effects = materialize_counted(
        levels(models.train).select("factor", "level", (F.col("sum_y") / (F.col("n") + F.lit(lam))).alias("prediction"), F.lit(True).alias("seen"))
    )
    scored = null_safe_join(levels(models.validation), effects, ["factor", "level"], right_rows=n_effects)
    scored = scored.withColumns({"prediction": F.coalesce("prediction", F.lit(0.0)), "unseen": F.col("seen").isNull()})
    names = spark.createDataFrame([(f,) for f in FURTHER_FACTORS], "factor string")
    return names.join(rmse_from_cells(scored, by=["factor"]), "factor", "left").select(
        "factor", "rmse", F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"),
        improvement_pct(F.col("rmse"), F.lit(base).cast("double")).alias("improvement_pct"),
    )
