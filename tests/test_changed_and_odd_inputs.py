"""Jobs on tables that change, are empty after cleaning, or hold broken lines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from effectlab.functions.csv import parses
from effectlab.functions.parsing import decimal_number
from effectlab.plans import prepared, sales

from table_checks import folder


def _write(spark, df, path):
    df.write.mode("overwrite").parquet(f"{path}/sale_records.parquet")


def test_replaced_table_gives_new_rows(spark, tmp_path):
    raw = spark.read.parquet(f"{folder('sf0.001')}/sale_records.parquet")
    _write(spark, raw, tmp_path)
    before = sales.stratified_split(spark, str(tmp_path)).count()
    _write(spark, raw.limit(100), tmp_path)
    after = sales.stratified_split(spark, str(tmp_path)).count()
    assert after == sales.clean_sales(spark, str(tmp_path)).count() < 100 < before


@pytest.mark.parametrize(
    "job", [sales.borough_effects, sales.borough_effect_histogram, sales.predict_effects, sales.validation_residuals_by_borough]
)
def test_no_clean_rows_give_no_result_rows(spark, tmp_path, job):
    raw = spark.read.parquet(f"{folder('sf0.001')}/sale_records.parquet")
    _write(spark, raw.limit(50).withColumn("sale_price", F.lit("0")), tmp_path)
    assert job(spark, str(tmp_path)).count() == 0


def test_long_broken_lines_are_classified(spark):
    lines = [("," * 50_000, True), ("," * 50_000 + '"a"b', False), ('"a,""b",' * 20_000, True)]
    found = spark.createDataFrame(lines, "line string, good boolean").select(parses(F.col("line")), "good").collect()
    assert all(a == b for a, b in found)


def test_numbers_beyond_the_range_are_null(spark):
    row = spark.createDataFrame([("1e999", "-1e999", "1e300")], "a string, b string, c string")
    assert tuple(row.select(*map(decimal_number, "abc")).first()) == (None, None, 1e300)


def test_validation_prices_do_not_choose_lambda(spark):
    m = prepared.models(spark, folder("sf0.001"))
    first = sales.honest_score(spark, m).first()
    other = prepared.SalesModels(m.train, m.validation.withColumn("sale_price", F.col("sale_price") * 3 + 1), m.mu)
    second = sales.honest_score(spark, other).first()
    assert first["lambda"] == second["lambda"] and first["tuning_rmse"] == pytest.approx(second["tuning_rmse"])
    assert first["rmse"] != second["rmse"] and first["n"] == m.validation.count()


def test_residuals_add_up_to_the_tuned_rmse(spark):
    path = folder("sf0.001")
    rows = sales.validation_residuals_by_borough(spark, path).collect()
    n = sum(r.n for r in rows)
    assert n == prepared.validation_rows(spark, path).count()
    assert math.sqrt(sum(r.n * r.rmse**2 for r in rows) / n) == pytest.approx(sales.best_lambda(spark, path).first()["rmse"])
