"""All four price effects fitted at once, so that no factor comes first."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.parsing import level_text
from effectlab.operators.effects import LAMBDA, EffectFit, rmse_from_cells, score
from effectlab.operators.evaluation import best_lambda
from effectlab.plans import prepared as prep
from effectlab.schema import SHRUNK_FACTORS
from effectlab.session import materialize_counted

#: Without shrinkage the effects would not be unique, so the grid begins above 0.
LAMBDAS = [v for v in prep.LAMBDAS if v > 0]


def fit_jointly(train_cells: DataFrame, factors: list[str], lambdas: list[float], mu: float) -> EffectFit:
    """The effects that together minimise the squared error plus lambda times the sum
    of their squares, at every value of ``lambdas``.

    Spark reduces the sales to how many share each pair of levels, and their price sums
    at each level. These tables follow the number of boroughs, categories, zip codes and
    unit counts, not of sales. The linear equations they form are solved on the driver,
    with one decomposition for all lambdas.
    """
    spark = train_cells.sparkSession
    level = lambda f: F.struct(F.lit(f).alias("factor"), level_text(F.col(f)).alias("level"))
    levels = F.array(*map(level, factors))
    pairs = train_cells.select("n", "sum_y", F.explode(levels).alias("a"), levels.alias("all"))
    pairs = pairs.select("n", "sum_y", "a", F.explode("all").alias("b")).groupBy("a", "b")
    counts = pairs.agg(F.sum("n").alias("n"), F.sum(F.col("sum_y") - F.col("n") * F.lit(mu)).alias("y")).collect()
    place = {r.a: i for i, r in enumerate(r for r in counts if r.a == r.b)}
    shared, total = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in counts:
        shared[place[r.a], place[r.b]] = r.n
        if r.a == r.b:
            total[place[r.a]] = r.y
    spread, axes = np.linalg.eigh(shared)
    effects = axes @ ((axes.T @ total)[:, None] / (np.maximum(spread, 0)[:, None] + np.array(lambdas)))

    fit = EffectFit(mu=mu, factors=list(factors))
    for f in factors:
        own = [(x.level, i) for x, i in place.items() if x.factor == f]
        table = pd.DataFrame(
            {
                LAMBDA: np.tile(np.array(lambdas, float), len(own)),
                "level": pd.Series([x for x, _ in own for _ in lambdas], dtype=object),
                "n": np.repeat([int(shared[i, i]) for _, i in own], len(lambdas)),
                "effect": np.concatenate([effects[i] for _, i in own]) if own else np.zeros(0),
            }
        )
        rows = spark.createDataFrame(table, f"{LAMBDA} double, level string, n long, effect double")
        typed = F.col("level").cast(train_cells.schema[f].dataType).alias(f)
        fit.tables[f], fit.rows[f] = materialize_counted(rows.select(LAMBDA, typed, "n", "effect"))
    return fit


def joint_effects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit and tune all effects at once. The tuning curve (``lambda_sweep``), the effects
    (``model_effects``) and the mean price (``model_mean``) are written, replacing earlier
    output; the effects are returned, read back. Without validation rows to tune on
    there are none."""
    out = out_dir or prep.job_folder(spark, "joint_effects", folder)
    return tune_jointly(prep.models(spark, folder), out)


def tune_jointly(models: prep.SalesModels, out: str) -> DataFrame:
    """``joint_effects`` of any split."""
    spark = models.train.sparkSession
    fit = fit_jointly(models.train_cells(), SHRUNK_FACTORS, LAMBDAS, models.mu)
    scored = score(models.validation_cells(), fit, lambdas=LAMBDAS)
    rmse_from_cells(scored, by=[LAMBDA]).select(LAMBDA, "rmse").write.mode("overwrite").parquet(f"{out}/lambda_sweep")
    best = best_lambda(spark.read.parquet(f"{out}/lambda_sweep")).first()
    lam = None if best is None else best[LAMBDA]
    mean = None if models.mu != models.mu else models.mu
    spark.createDataFrame([(mean, lam)], "mean_price double, lambda double").write.mode("overwrite").parquet(f"{out}/model_mean")
    effects = fit.effects().where(F.col(LAMBDA) == F.lit(lam).cast("double"))
    effects.select("factor", "level", "n", "effect", LAMBDA).write.mode("overwrite").parquet(f"{out}/model_effects")
    return spark.read.parquet(f"{out}/model_effects")
