"""The named sale jobs. Each takes ``(spark, folder)``, where ``folder`` holds
the Parquet tables, and returns a DataFrame.

Cleaning, holdout and models are shared through ``effectlab.plans.prepared``
so a session that runs several jobs parses the raw table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.parsing import format_amount, level_text, plain_amount, round_to_week
from effectlab.operators import boxplot, histogram, profiling, smoothing
from effectlab.operators.cleaning import clean_sales as clean_operator
from effectlab.operators import evaluation
from effectlab.operators.evaluation import improvement_pct, leaderboard
from effectlab.operators.joins import null_safe_join
from effectlab.operators.split import stratified_split as split_operator
from effectlab.plans import prepared as prep
from effectlab.schema import CLEAN_COLUMNS, NESTED_FACTORS, PROFILE_COLUMNS, SALE_FIELDS, SHRUNK_FACTORS
from effectlab.session import checked_broadcast, materialize
from effectlab.sources import feed
from effectlab.sources.tables import building_classes, sale_feed_lines, sale_records

MILLION = 1_000_000.0
HIST_BOUND = 10_000_000
BOX_BOUND = 100_000_000
HIST_WIDTH = 0.5
UNIT_BOUND = 1000
YEAR_FLOOR = 1800
MIN_GROUPS = 10
MIN_ROWS = 10

# Method labels of the leaderboard, in build order (the report's wording).
METHODS = [
    "Just the average",
    "BOROUGH Effect Model",
    "BOROUGH & COMMERCIAL Effects Model",
    "BOROUGH & COMMERCIAL & BUILDING CLASS Effects Model",
    "BOROUGH & COMMERCIAL & BUILDING CLASS & ZIPCODE Effects Model",
    "Regularized BOROUGH & COMMERCIAL & BUILDING CLASS & ZIPCODE Effects Model",
]

# ---------------------------------------------------------------- cleaning


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, filtered sale rows C (price above 1,000, real zip code)."""
    return clean_operator(sale_records(spark, folder)).select("sale_id", *CLEAN_COLUMNS)


def clean_sales_text_compare(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning with the price floor compared as text, as first written."""
    return clean_operator(sale_records(spark, folder), price_rule="text")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stratum and holdout flag of every clean row (10%, seed 1)."""
    return prep.split_rows(spark, folder).select("sale_id", "stratum", "is_validation")


def stratum_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, price range and holdout count per price stratum."""
    return prep.split_rows(spark, folder).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_validation").cast("long").alias("n_validation"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )


def write_split_tables(split: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write training and validation tables (replacing earlier output)."""
    cols = ["sale_id", *CLEAN_COLUMNS]
    train_path, val_path = f"{out_dir}/training", f"{out_dir}/validation"
    split.where(~F.col("is_validation")).select(*cols).write.mode("overwrite").parquet(train_path)
    split.where(F.col("is_validation")).select(*cols).write.mode("overwrite").parquet(val_path)
    return train_path, val_path


def read_split_tables(spark: SparkSession, train_path: str, val_path: str) -> DataFrame:
    """Training and validation tables read back as one table with ``is_validation``."""
    train = spark.read.parquet(train_path).withColumn("is_validation", F.lit(False))
    val = spark.read.parquet(val_path).withColumn("is_validation", F.lit(True))
    return train.unionByName(val)


def sales_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows -> clean rows -> 90/10 split, written as training and
    validation tables; returns both tables, read back, with the flag."""
    out = out_dir or prep.job_folder(spark, "sales_ingest", folder)
    raw = sale_records(spark, folder)
    clean = materialize(clean_operator(raw))
    split = split_operator(clean, fraction=prep.HOLDOUT_FRACTION, seed=prep.HOLDOUT_SEED)
    paths = write_split_tables(split, out)
    return read_split_tables(spark, *paths)


# -------------------------------------------------------------- CSV feed


def _classified_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.classify_lines(sale_feed_lines(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 text fields of every well-formed data line of the CSV feed."""
    return feed.parsed_fields(_classified_feed(spark, folder))


def sales_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line that is not a data line or the header at line 1."""
    return feed.quarantine(_classified_feed(spark, folder))


def clean_feed(parsed: DataFrame) -> DataFrame:
    """Clean rows of parsed feed lines, keyed by file and line."""
    return clean_operator(parsed, key=["file_name", "line_no"])


def sales_csv_ingest(
    spark: SparkSession, folder: str, out_dir: str | None = None, csv_files: str | None = None
) -> DataFrame:
    """Feed lines -> parsed -> clean table, with bad lines quarantined.

    The lines come from the folder's table of delivered lines, or from the CSV
    files under ``csv_files`` if that is given.
    Both tables are written (replacing earlier output); the clean table is
    returned, read back.
    """
    out = out_dir or prep.job_folder(spark, "sales_csv_ingest", csv_files or folder)
    lines = feed.read_feed_files(spark, csv_files) if csv_files else sale_feed_lines(spark, folder)
    classified = feed.classify_lines(lines)
    feed.quarantine(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean_feed(feed.parsed_fields(classified)).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def load_csv_folder(spark: SparkSession, csv_files: str, out_dir: str, named_folders: bool = False) -> DataFrame:
    """Load a folder of delivered CSV files and account for every line.

    Writes the tables ``clean`` and ``quarantine`` under ``out_dir``, replacing
    earlier output, and returns for each file how many of its lines are the header,
    quarantined, dropped by the filter of clean sales, or clean.
    """
    lines = materialize(feed.classify_lines(feed.read_feed_files(spark, csv_files, named_folders)))
    feed.quarantine(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean_feed(feed.parsed_fields(lines)).write.mode("overwrite").parquet(f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean").groupBy("file_name").agg(F.count(F.lit(1)).alias("_clean"))
    of_kind = lambda kind: F.count_if(F.col("kind") == kind).cast("long")
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        of_kind("header").alias("n_header"),
        of_kind("quarantine").alias("n_quarantined"),
        of_kind("data").alias("_data"),
    )
    n_clean = F.coalesce("_clean", F.lit(0)).cast("long")
    return files.join(clean, "file_name", "left").select(
        "file_name", "n_lines", "n_header", "n_quarantined", (F.col("_data") - n_clean).alias("n_dropped"), n_clean.alias("n_clean")
    )


def score_feed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Score every clean feed sale with the tuned shrunk model."""
    rows = clean_feed(feed.parse_feed_lines(sale_feed_lines(spark, folder)))
    scored = prep.tuned_scores(rows, prep.models(spark, folder))
    return scored.select("file_name", "line_no", "sale_price", "prediction", "unseen")


# ------------------------------------------------------------ data checks


def sale_fields_digest(fields: list[str]) -> F.Column:
    """SHA-256 of an unambiguous encoding of the raw fields.

    Each field is written as ``N`` when null, else ``S<length>:<text>``, so
    two rows have the same encoding exactly when every field is equal (case
    and spaces included, nulls equal). Grouping by the 32-byte digest instead
    of the 21 texts keeps the shuffle small; two different rows could share a
    group only through a SHA-256 collision.
    """
    parts = [
        F.when(F.col(c).isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), F.col(c))
        )
        for c in fields
    ]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def repeated_sale_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of raw rows identical in all 21 sale fields (two or more)."""
    raw = sale_records(spark, folder)
    return (
        raw.groupBy(sale_fields_digest(SALE_FIELDS).alias("_digest"))
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.count(F.lit(1)).alias("n"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n") >= 2)
        .select("first_record_id", "n", "first_received", "last_received")
    )


def unknown_building_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Building class codes of clean sales missing from the code list."""
    counts = prep.clean_rows(spark, folder).groupBy("building_class").agg(F.count(F.lit(1)).alias("n"))
    known = building_classes(spark, folder).select("building_class")
    # The code list is a fixed reference table; aggregate first, then anti-join.
    return counts.join(checked_broadcast(known), "building_class", "left_anti")


def validation_unseen_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of each model factor seen in validation but never in training.

    Read from the cell tables of the models (one row per combination of
    levels with its row count), not from the rows.
    """
    m = prep.models(spark, folder)
    train, val = m.train_cells(), m.validation_cells()
    parts = []
    for f in NESTED_FACTORS:
        seen = train.select(f).distinct()
        val_levels = val.groupBy(f).agg(F.sum("n").cast("long").alias("n"))
        missing = null_safe_join(val_levels, seen, [f], how="left_anti", broadcast_right=True)
        parts.append(missing.select(F.lit(f).alias("factor"), level_text(F.col(f)).alias("level"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- profiles


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten training rows with the smallest sale_id."""
    return profiling.head_rows(prep.training_table(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the training table."""
    return profiling.shape(prep.training_table(spark, folder))


def distinct_zipcodes(spark: SparkSession, folder: str) -> DataFrame:
    """The zip codes present in the training rows."""
    return profiling.distinct_values(prep.training_rows(spark, folder), "zipcode")


def distinct_zipcode_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct training zip codes."""
    return profiling.distinct_count(prep.training_rows(spark, folder), "zipcode", "n_zipcodes")


def approx_distinct_zipcodes(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct training zip codes, for inputs too large to count exactly."""
    return profiling.approx_distinct_count(prep.training_rows(spark, folder), "zipcode", "n_zipcodes")


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile of the training rows: nulls, and min, exact quartiles, mean and max of numbers and dates."""
    return profiling.column_summary(prep.training_rows(spark, folder), PROFILE_COLUMNS)


def approx_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The column profile with sketch quartiles (rank error under 0.01%) for very large inputs."""
    return profiling.column_summary(prep.training_rows(spark, folder), PROFILE_COLUMNS, approx=True)


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Training price quartiles from a sketch with rank error under 0.01%."""
    pct = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], profiling.APPROX_ACCURACY)
    q = prep.training_rows(spark, folder).agg(pct.alias("q"))
    return q.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(p).alias("p"), F.col("q")[i].alias("price")) for i, p in enumerate([0.25, 0.5, 0.75])]
            )
        )
    )


def distinct_price_labels(
    spark: SparkSession, folder: str, group: str = "year_month", bound: float = BOX_BOUND
) -> DataFrame:
    """One point per distinct training price, labelled by its first sale."""
    return profiling.first_per_group(prep.training_rows(spark, folder), "sale_price", group, bound=bound)


def _means(spark, folder, key, rows_filter=None, scale=MILLION, name="price_millions", min_rows=None):
    rows = prep.training_rows(spark, folder)
    if rows_filter is not None:
        rows = rows.where(rows_filter)
    return profiling.group_means(rows, key, name=name, scale=scale, min_rows=min_rows)


def year_built_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training price in millions per construction year after 1800: the points of the year-built trend."""
    return _means(spark, folder, "year_built", F.col("year_built") > YEAR_FLOOR)


def residential_unit_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price in millions per residential unit count (prices under 10M, counts under 1000)."""
    return _means(
        spark, folder, "residential", (F.col("sale_price") < HIST_BOUND) & (F.col("residential") < UNIT_BOUND)
    )


def commercial_unit_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price in millions per commercial unit count (prices under 10M, counts under 1000)."""
    return _means(
        spark, folder, "commercial", (F.col("sale_price") < HIST_BOUND) & (F.col("commercial") < UNIT_BOUND)
    )


def building_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training price per building class category: the values behind the building histogram."""
    return _means(spark, folder, "building", scale=1.0, name="mean_price")


def zipcode_price_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training price per zip code: the values behind the zip code histogram."""
    return _means(spark, folder, "zipcode", scale=1.0, name="mean_price")


def commercial_price_means_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training price per commercial unit count seen in at least 10 training rows."""
    return _means(spark, folder, "commercial", scale=1.0, name="mean_price", min_rows=MIN_ROWS)


def borough_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each borough's mean deviation of training price from the training mean."""
    return profiling.group_effects(prep.training_rows(spark, folder), "borough", prep.training_mean(spark, folder))


def weekly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training price in millions per nearest-Sunday week."""
    rows = prep.training_rows(spark, folder).withColumn(
        "week", round_to_week(F.col("sale_date"), F.col("sale_seconds"))
    )
    return profiling.group_means(rows, "week", scale=MILLION, name="price_millions")


# ------------------------------------------------------------- histograms


def _hist_rows(spark, folder):
    rows = prep.training_rows(spark, folder).where(F.col("sale_price") < HIST_BOUND)
    return rows.withColumn("_x", F.col("sale_price") / F.lit(MILLION))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Training prices under 10M in half-million bins centred on multiples of 0.5."""
    return histogram.histogram_width(_hist_rows(spark, folder), "_x", HIST_WIDTH)


def price_histogram_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """The price histogram per borough, on one bin range shared by all boroughs."""
    return histogram.histogram_width(_hist_rows(spark, folder), "_x", HIST_WIDTH, facet="borough")


def price_histogram_by_tax_class(spark: SparkSession, folder: str) -> DataFrame:
    """The price histogram per tax class at time of sale, on one shared bin range."""
    return histogram.histogram_width(_hist_rows(spark, folder), "_x", HIST_WIDTH, facet="tax_class")


def borough_effect_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The borough effects in 10 bins."""
    return histogram.histogram_bins(borough_effects(spark, folder), "effect", 10)


def commercial_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per commercial unit count in 30 bins, when there are at least 10 counts."""
    means = profiling.keep_if_enough_groups(_means(spark, folder, "commercial", scale=1.0, name="v"), MIN_GROUPS)
    return histogram.histogram_bins(means, "v", 30)


def building_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per building category in 30 bins, when there are at least 10 categories."""
    means = profiling.keep_if_enough_groups(_means(spark, folder, "building", scale=1.0, name="v"), MIN_GROUPS)
    return histogram.histogram_bins(means, "v", 30)


def zipcode_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per zip code in 3 bins."""
    return histogram.histogram_bins(_means(spark, folder, "zipcode", scale=1.0, name="v"), "v", 3)


# -------------------------------------------------------------- box plots


def _points(spark, folder, group, bound):
    return distinct_price_labels(spark, folder, group=group, bound=bound)


def monthly_price_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of distinct training prices (millions, under 100M) per sale month."""
    return boxplot.boxplot_stats(_points(spark, folder, "year_month", BOX_BOUND))


def borough_price_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of distinct training prices (millions, under 100M) per borough."""
    return boxplot.boxplot_stats(_points(spark, folder, "borough", BOX_BOUND))


def zipcode_price_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of distinct training prices (millions, under 100M) per zip code."""
    return boxplot.boxplot_stats(_points(spark, folder, "zipcode", BOX_BOUND))


def building_class_price_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of distinct training prices (millions, under 10M) per building class."""
    return boxplot.boxplot_stats(_points(spark, folder, "building_class", HIST_BOUND))


def approx_zipcode_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Zip code box-plot statistics from sketch quartiles, for very large inputs."""
    return boxplot.boxplot_stats(_points(spark, folder, "zipcode", BOX_BOUND), approx=True)


_OUTLIER_COLUMNS = ["sale_price", "label", "price_millions"]


def monthly_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training prices beyond their sale month's whiskers."""
    return boxplot.boxplot_outliers(_points(spark, folder, "year_month", BOX_BOUND)).select(*_OUTLIER_COLUMNS)


def borough_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training prices beyond their borough's whiskers."""
    return boxplot.boxplot_outliers(_points(spark, folder, "borough", BOX_BOUND)).select(*_OUTLIER_COLUMNS)


def zipcode_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training prices beyond their zip code's whiskers."""
    return boxplot.boxplot_outliers(_points(spark, folder, "zipcode", BOX_BOUND)).select(*_OUTLIER_COLUMNS)


def building_class_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training prices beyond their building class's whiskers."""
    return boxplot.boxplot_outliers(_points(spark, folder, "building_class", HIST_BOUND)).select(*_OUTLIER_COLUMNS)


# ----------------------------------------------------------------- trends


def year_built_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend (80-point grid, 95% band) of mean price against construction year."""
    return smoothing.loess(year_built_price_means(spark, folder), "year_built", "price_millions")


def weekly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend of the weekly mean price over the sale year."""
    points = weekly_mean(spark, folder).where(F.col("week").isNotNull()).withColumn("_x", F.unix_date("week"))
    return smoothing.loess(points, "_x", "price_millions")


def residential_units_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend of mean price against residential unit count."""
    return smoothing.loess(residential_unit_price_means(spark, folder), "residential", "price_millions")


def commercial_units_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend of mean price against commercial unit count."""
    return smoothing.loess(commercial_unit_price_means(spark, folder), "commercial", "price_millions")


# ----------------------------------------------------------------- models


def model_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of predicting every sale at the training mean: the baseline."""
    return prep.models(spark, folder).nested_rmse(0)


def model_one_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the mean plus a borough effect."""
    return prep.models(spark, folder).nested_rmse(1)


def model_two_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the mean plus borough and commercial-unit effects, fitted in that order."""
    return prep.models(spark, folder).nested_rmse(2)


def model_three_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE with borough, commercial and building category effects, fitted in that order."""
    return prep.models(spark, folder).nested_rmse(3)


def model_four_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE with borough, commercial, building and zip code effects, unshrunk."""
    return prep.models(spark, folder).nested_rmse(4)


def four_effects_table(spark: SparkSession, folder: str) -> DataFrame:
    """The effect per level of the unshrunk four-factor model."""
    return prep.models(spark, folder).nested_fit().effects().drop("lambda")


def lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The tuning curve: validation RMSE of the shrunk model at every lambda of the grid."""
    return prep.models(spark, folder).sweep()


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """The grid lambda with the lowest validation RMSE (ties: smaller lambda)."""
    return evaluation.best_lambda(prep.models(spark, folder).sweep())


def regularized_effects(spark: SparkSession, folder: str) -> DataFrame:
    """The effect per level of the shrunk model at the best lambda."""
    fit = prep.models(spark, folder).tuned_fit()
    if fit is None:
        return spark.createDataFrame([], "factor string, level string, n bigint, effect double")
    return fit.effects().drop("lambda")


def predict_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each validation sale scored with the tuned shrunk model, flagging unseen levels."""
    m = prep.models(spark, folder)
    rows = m.validation.select("sale_id", *SHRUNK_FACTORS)
    return prep.tuned_scores(rows, m).select("sale_id", "prediction", "unseen")


def validation_residuals_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and RMSE of the tuned model's validation residuals per borough,
    to show where the model misses."""
    m = prep.models(spark, folder)
    residual = F.col("sale_price") - F.col("prediction")
    return prep.tuned_scores(m.validation, m).groupBy("borough").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def tuned_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """The validation RMSE of a model tuned on a slice of the training rows.

    The validation rows have no part in the choice of lambda, so unlike the
    lowest point of the tuning curve this score isn't optimistic.
    """
    return honest_score(spark, prep.models(spark, folder))


def honest_score(spark: SparkSession, m: prep.SalesModels) -> DataFrame:
    """``lambda, tuning_rmse, rmse, n``: tune within ``m.train``, refit on all of
    it and score ``m.validation``."""
    train = m.train.drop("stratum", "is_validation")
    inner = split_operator(train, fraction=prep.HOLDOUT_FRACTION, seed=prep.HOLDOUT_SEED)
    best = prep.SalesModels.from_split(inner).best()
    lam, tuning = best or (None, None)
    scored = None if lam is None else m.sweep().where(F.col("lambda") == lam).first()
    row = (lam, tuning, None if scored is None else scored["rmse"], m.validation.count())
    return spark.createDataFrame([row], "lambda double, tuning_rmse double, rmse double, n bigint")


def effect_order_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of both factor orders without shrinkage (lambda 0)."""
    m = prep.models(spark, folder)
    scores = [(order, m.order_rmse(order).first()) for order in (NESTED_FACTORS, SHRUNK_FACTORS)]
    rows = [(",".join(order), s["rmse"], s["n_unseen"]) for order, s in scores]
    return spark.createDataFrame(rows, "factor_order string, rmse double, n_unseen bigint")


def _leaderboard_rows(m: prep.SalesModels, unseen: str) -> list[tuple[int, str, float | None]]:
    nested = {r["model"]: r["rmse"] for r in m.nested_scores(unseen).collect()}
    rows = [(k + 1, METHODS[k], nested.get(k)) for k in range(5)]
    best = m.best(unseen=unseen)
    rows.append((6, METHODS[5], None if best is None else best[1]))
    return rows


def model_leaderboard(spark: SparkSession, m: prep.SalesModels) -> DataFrame:
    """The six-model leaderboard of a fitted split, with improvement over the baseline."""
    return leaderboard(spark, _leaderboard_rows(m, "zero"))


def model_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows -> clean -> split (tables written) -> six models -> the RMSE
    leaderboard with improvement over the baseline; the tuning curve and the
    leaderboard are written too. Returns the leaderboard, read back."""
    out = out_dir or prep.job_folder(spark, "model_comparison", folder)
    split = prep.split_rows(spark, folder)
    paths = write_split_tables(split, out)
    m = prep.SalesModels.from_split(read_split_tables(spark, *paths))
    m.sweep().write.mode("overwrite").parquet(f"{out}/lambda_sweep")
    model_leaderboard(spark, m).write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


def leaderboard_strict_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard where a validation level unseen in training makes the
    prediction, and so the RMSE, null."""
    m = prep.models(spark, folder)
    return leaderboard(spark, _leaderboard_rows(m, "null"), with_improvement=False)


def sales_report_values(spark: SparkSession, folder: str) -> DataFrame:
    """The inline figures of the report, as one row."""
    m = prep.models(spark, folder)
    train = prep.training_rows(spark, folder)
    stats = train.agg(
        F.count(F.lit(1)).alias("n_train"),
        F.count_distinct("zipcode").alias("n_zipcodes"),
        F.avg("sale_price").alias("mean_price"),
    )
    naive = m.nested_rmse(0).first()["rmse"]
    best = m.best()
    lam, final = (None, None) if best is None else best
    out = stats.select(
        F.col("n_train").cast("long"),
        F.lit(len(PROFILE_COLUMNS)).cast("int").alias("n_columns"),
        F.col("n_zipcodes").cast("long"),
        F.col("mean_price").cast("double"),
        F.lit(naive).cast("double").alias("naive_rmse"),
        F.lit(lam).cast("double").alias("best_lambda"),
        F.lit(final).cast("double").alias("final_rmse"),
    )
    return out.select(
        "*",
        improvement_pct(F.col("final_rmse"), F.col("naive_rmse")).alias("improvement_pct"),
        plain_amount(F.col("mean_price"), 2).alias("mean_price_text"),
        format_amount(F.col("naive_rmse"), 2).alias("naive_rmse_text"),
    )


def training_profile(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The profiling job: head, summary, shape, zip count and the chart
    tables, each written to its own table. Returns ``table, path, rows``."""
    out = out_dir or prep.job_folder(spark, "training_profile", folder)
    tables = {
        "head_rows": head_rows,
        "column_summary": column_summary,
        "table_shape": table_shape,
        "distinct_zipcode_count": distinct_zipcode_count,
        "price_histogram": price_histogram,
        "price_histogram_by_borough": price_histogram_by_borough,
        "price_histogram_by_tax_class": price_histogram_by_tax_class,
        "weekly_price_trend": weekly_price_trend,
        "year_built_trend": year_built_trend,
        "residential_units_trend": residential_units_trend,
        "commercial_units_trend": commercial_units_trend,
        "monthly_price_boxes": monthly_price_boxes,
        "borough_price_boxes": borough_price_boxes,
        "zipcode_price_boxes": zipcode_price_boxes,
        "building_class_price_boxes": building_class_price_boxes,
    }
    written = []
    for name, job in tables.items():
        path = f"{out}/{name}"
        job(spark, folder).write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "table string, path string, rows bigint")
