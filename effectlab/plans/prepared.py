"""Shared, materialised inputs of the sale jobs.

The clean rows are computed once per session and input folder and
materialised to the checkpoint folder; the holdout is a map-side view of
them. Every profile and model reads these instead of re-parsing the raw
rows. The cell tables and fitted effects of the model jobs are materialised
the same way.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.cleaning import clean_sales
from effectlab.operators.effects import EffectFit, cells, fit_effects, nested_rmses, rmse_from_cells, score
from effectlab.operators.evaluation import best_lambda
from effectlab.operators.split import stratified_split
from effectlab.schema import CLEAN_COLUMNS, NESTED_FACTORS, SHRUNK_FACTORS
from effectlab.session import checkpoint_root, drop_materialized, materialize
from effectlab.sources.grid import lambda_values
from effectlab.sources.tables import sale_records

HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 1
LAMBDAS = lambda_values()

_MEMO: dict[tuple[str, str, str], object] = {}
# The state of a folder's sale table for which its results were kept.
_SEEN: dict[tuple[str, str], str] = {}


def _table_state(spark: SparkSession, folder: str) -> str:
    """Names, sizes and modification times of the sale table's files. Times of access
    are left out, as reading a table doesn't change it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/sale_records.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub(r"access_time=\d+", "", "\n".join(status.toString() for status in files.listStatus(path)))


def _memo(spark: SparkSession, folder: str, name: str, build):
    """A result kept for as long as the folder's sale table doesn't change."""
    app = spark.sparkContext.applicationId
    key = (app, folder, name)
    state = _table_state(spark, folder)
    if _SEEN.get((app, folder)) != state:
        for old in [k for k in _MEMO if k[:2] == (app, folder)]:
            del _MEMO[old]
        _SEEN[app, folder] = state
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def release(spark: SparkSession) -> int:
    """Forget the memoised tables and models of this session and delete the
    intermediate tables this process wrote; returns the folders removed.
    Job outputs (``job_folder``) are kept."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _MEMO if k[0] == app]:
        del _MEMO[key]
    return drop_materialized(spark)


def job_folder(spark: SparkSession, job: str, folder: str) -> str:
    """A stable output folder for ``job`` run on input ``folder``.

    It lies under ``spark.checkpoint.dir`` (shared storage on a cluster), so
    a rerun on the same input replaces the previous output. A folder that is
    set on the context only gets a subfolder for each session; outputs lie
    beside those.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark).rstrip("/").rpartition("/")[0]
    digest = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/effectlab-jobs/{job}/{digest}"


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows C of the folder's sale table, with ``sale_seconds``."""
    return _memo(
        spark,
        folder,
        "clean",
        lambda: materialize(clean_sales(sale_records(spark, folder), with_sale_time=True)),
    )


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with ``stratum`` and ``is_validation``: a map-side view of
    the materialised clean rows."""
    return _memo(
        spark,
        folder,
        "split",
        lambda: stratified_split(clean_rows(spark, folder), fraction=HOLDOUT_FRACTION, seed=HOLDOUT_SEED),
    )


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows T (clean columns plus ``sale_seconds``)."""
    return split_rows(spark, folder).where(~F.col("is_validation")).drop("is_validation", "stratum")


def validation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows V."""
    return split_rows(spark, folder).where(F.col("is_validation")).drop("is_validation", "stratum")


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """T with exactly the clean_sales columns."""
    return training_rows(spark, folder).select("sale_id", *CLEAN_COLUMNS)


def training_mean(spark: SparkSession, folder: str) -> float | None:
    """Mean training price (memoised scalar)."""
    return _memo(
        spark, folder, "mu", lambda: training_rows(spark, folder).agg(F.avg("sale_price")).first()[0]
    )


@dataclass
class SalesModels:
    """The fitted models of the report over one train/validation split."""

    train: DataFrame
    validation: DataFrame
    mu: float
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_split(cls, split: DataFrame) -> "SalesModels":
        """Models over a table of clean rows with ``is_validation``."""
        train = split.where(~F.col("is_validation"))
        validation = split.where(F.col("is_validation"))
        mu = train.agg(F.avg("sale_price")).first()[0]
        return cls(train=train, validation=validation, mu=float(mu) if mu is not None else float("nan"))

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def train_cells(self) -> DataFrame:
        """Training rows reduced to one row per combination of factor levels."""
        return self._get("train_cells", lambda: materialize(cells(self.train, NESTED_FACTORS)))

    def validation_cells(self) -> DataFrame:
        """Validation rows reduced to one row per combination of factor levels."""
        return self._get("validation_cells", lambda: materialize(cells(self.validation, NESTED_FACTORS)))

    def nested_fit(self) -> EffectFit:
        """Unshrunk effects in the order borough, commercial, building, zip."""
        return self._get("nested", lambda: fit_effects(self.train_cells(), NESTED_FACTORS, [0.0], self.mu))

    def nested_scores(self, unseen: str = "zero") -> DataFrame:
        """``model`` (the number of nested effects, 0 to 4), ``rmse``, ``n`` and
        ``n_unseen`` of all unshrunk models (materialised)."""

        def build():
            return materialize(nested_rmses(self.validation_cells(), self.nested_fit(), unseen=unseen))

        return self._get(f"nested_scores_{unseen}", build)

    def nested_rmse(self, k: int, unseen: str = "zero") -> DataFrame:
        """``rmse, n, n_unseen`` of the mean plus the first ``k`` nested effects."""
        own = self.nested_scores(unseen).where(F.col("model") == k)
        return own.agg(*(F.max(c).alias(c) for c in ("rmse", "n", "n_unseen")))  # one row, also without sales

    def order_rmse(self, factors: list[str]) -> DataFrame:
        """``rmse, n, n_unseen`` of unshrunk effects fitted in the given order."""
        fit = fit_effects(self.train_cells(), factors, [0.0], self.mu)
        scored = score(self.validation_cells(), fit, unseen="zero", lambdas=[0.0])
        return rmse_from_cells(scored, unseen="zero").select("rmse", "n", "n_unseen")

    def shrunk_fit(self) -> EffectFit:
        """Shrunk effects in the order borough, building, zip, commercial, at
        every lambda of the grid."""
        return self._get("shrunk", lambda: fit_effects(self.train_cells(), SHRUNK_FACTORS, LAMBDAS, self.mu))

    def sweep(self, unseen: str = "zero") -> DataFrame:
        """The tuning curve ``lambda, rmse`` over the grid (materialised)."""

        def build():
            scored = score(self.validation_cells(), self.shrunk_fit(), unseen=unseen, lambdas=LAMBDAS)
            return materialize(rmse_from_cells(scored, by=["lambda"], unseen=unseen).select("lambda", "rmse"))

        return self._get(f"sweep_{unseen}", build)

    def best(self, unseen: str = "zero") -> tuple[float, float] | None:
        """``(lambda, rmse)`` of the lowest non-null RMSE on the grid, or None."""
        row = best_lambda(self.sweep(unseen)).first()
        return None if row is None else (float(row["lambda"]), float(row["rmse"]))

    def tuned_fit(self) -> EffectFit | None:
        """The shrunk fit restricted to the best lambda."""
        best = self.best()
        if best is None:
            return None
        lam = best[0]
        full = self.shrunk_fit()
        tables = {f: t.where(F.col("lambda") == F.lit(lam)) for f, t in full.tables.items()}
        return EffectFit(mu=full.mu, factors=full.factors, tables=tables, rows=dict(full.rows))


def models(spark: SparkSession, folder: str) -> SalesModels:
    """The models fitted on the folder's holdout split (memoised)."""
    return _memo(spark, folder, "models", lambda: SalesModels.from_split(split_rows(spark, folder)))


def tuned_scores(rows: DataFrame, m: SalesModels) -> DataFrame:
    """Rows scored with the tuned model. Without rows to tune it on, predictions
    are null and every level is unseen."""
    fit = m.tuned_fit()
    if fit is None:
        return rows.withColumn("prediction", F.lit(None).cast("double")).withColumn("unseen", F.lit(True))
    return score(rows, fit, unseen="zero")
