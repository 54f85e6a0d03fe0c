"""Properties of the jobs whose output is partly open (no reference SQL),
and checks of their physical plans."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.operators import boxplot
from effectlab.operators.cleaning import clean_sales
from effectlab.plans import prepared as prep
from effectlab.plans import sales
from effectlab.schema import CSV_HEADER
from effectlab.sources.tables import sale_feed_lines, sale_records

from table_checks import folder

FOLDERS = ["sf0.01", "odd"]


def _training_prices(spark, path):
    return [r[0] for r in prep.training_rows(spark, path).select("sale_price").collect()]


def _rank_ok(values, q, p, eps=0.01):
    m = len(values)
    below = sum(v <= q for v in values)
    above = sum(v >= q for v in values)
    return q in set(values) and below >= (p - eps) * m and above >= (1 - p - eps) * m


@pytest.mark.parametrize("which", FOLDERS)
def test_every_feed_line_accounted_for_once(spark, which):
    path = folder(which)
    lines = sale_feed_lines(spark, path)
    data = sales.csv_scan(spark, path).select("file_name", "line_no")
    quarantine = sales.sales_csv_quarantine(spark, path).select("file_name", "line_no")
    header = lines.where(
        (F.col("line_no") == 1) & (F.regexp_replace("line", "\r$", "") == F.lit(CSV_HEADER))
    ).select("file_name", "line_no")
    parts = data.unionByName(quarantine).unionByName(header)
    assert parts.count() == lines.count()
    assert parts.distinct().count() == lines.count()
    assert quarantine.join(data, ["file_name", "line_no"]).count() == 0


@pytest.mark.parametrize("which", FOLDERS)
def test_quarantine_keeps_original_text_and_a_reason(spark, which):
    path = folder(which)
    q = sales.sales_csv_quarantine(spark, path)
    original = sale_feed_lines(spark, path).withColumnRenamed("line", "original")
    joined = q.join(original, ["file_name", "line_no"])
    assert joined.count() == q.count()
    assert joined.where(F.col("line") != F.col("original")).count() == 0
    assert q.where(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_price_quartiles_rank_error(spark, which):
    path = folder(which)
    prices = _training_prices(spark, path)
    for r in sales.approx_price_quartiles(spark, path).collect():
        assert _rank_ok(prices, r["price"], r["p"])


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_column_summary_bounds(spark, which):
    path = folder(which)
    exact = {r["column"]: r for r in sales.column_summary(spark, path).collect()}
    approx = {r["column"]: r for r in sales.approx_column_summary(spark, path).collect()}
    assert exact.keys() == approx.keys()
    rows = prep.training_rows(spark, path)
    for name, a in approx.items():
        e = exact[name]
        for k in ("kind", "n", "n_missing", "min", "max"):
            assert a[k] == e[k]
        if e["mean"] is not None:
            assert a["mean"] == pytest.approx(e["mean"], rel=1e-9)
        if a["kind"] == "text" or a["min"] is None:
            assert a["q1"] is None and a["median"] is None and a["q3"] is None
            continue
        col = F.unix_date(name).cast("double") if a["kind"] == "date" else F.col(name).cast("double")
        values = [r[0] for r in rows.select(col).where(col.isNotNull()).collect()]
        for k, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, a[k], p), (name, k)


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_zipcode_boxes_bounds(spark, which):
    path = folder(which)
    exact = {r["label"]: r for r in sales.zipcode_price_boxes(spark, path).collect()}
    approx = {r["label"]: r for r in sales.approx_zipcode_boxes(spark, path).collect()}
    assert exact.keys() == approx.keys()
    points = {}
    for r in sales.distinct_price_labels(spark, path, group="zipcode").collect():
        points.setdefault(r["label"], []).append(r["price_millions"])
    for label, a in approx.items():
        assert a["n"] == exact[label]["n"]
        for k, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(points[label], a[k], p)
        assert a["lower"] <= a["q1"] <= a["median"] <= a["q3"] <= a["upper"]


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_distinct_zipcodes_within_five_percent(spark, which):
    path = folder(which)
    exact = sales.distinct_zipcode_count(spark, path).first()["n_zipcodes"]
    approx = sales.approx_distinct_zipcodes(spark, path).first()["n_zipcodes"]
    assert abs(approx - exact) <= 0.05 * exact


def _loess_numpy(x, y, grid=80, span=0.75):
    x, y = np.asarray(x, float), np.asarray(y, float)
    q = int(math.floor(span * len(x)))
    out = []
    for x0 in np.linspace(x.min(), x.max(), grid):
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        u = (x - x0) / h
        w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        X = np.vstack([np.ones_like(u), u, u * u]).T
        A = X.T @ (w[:, None] * X)
        out.append(np.linalg.solve(A, X.T @ (w * y))[0] if abs(np.linalg.det(A)) > 1e-12 else None)
    return out


@pytest.mark.parametrize(
    "trend,points,x",
    [
        ("year_built_trend", "year_built_price_means", "year_built"),
        ("residential_units_trend", "residential_unit_price_means", "residential"),
        ("commercial_units_trend", "commercial_unit_price_means", "commercial"),
    ],
)
def test_trends_match_numpy_and_bands_contain_fit(spark, trend, points, x):
    path = folder("sf0.01")
    pts = getattr(sales, points)(spark, path).where(F.col(x).isNotNull()).collect()
    rows = getattr(sales, trend)(spark, path).orderBy("grid_index").collect()
    assert [r["grid_index"] for r in rows] == list(range(80))
    ref = _loess_numpy([p[x] for p in pts], [p["price_millions"] for p in pts])
    for r, e in zip(rows, ref):
        assert (r["fit"] is None) == (e is None)
        if e is not None:
            assert r["lower"] <= r["fit"] <= r["upper"]
            assert r["fit"] == pytest.approx(e, rel=1e-6, abs=1e-9)


def test_weekly_trend_spans_the_weeks(spark):
    path = folder("sf0.01")
    weeks = sales.weekly_mean(spark, path).where(F.col("week").isNotNull())
    lo, hi = weeks.agg(F.min(F.unix_date("week")), F.max(F.unix_date("week"))).first()
    rows = sales.weekly_price_trend(spark, path).orderBy("grid_index").collect()
    assert rows[0]["x"] == lo and rows[-1]["x"] == pytest.approx(hi)
    assert all(r["fit"] is not None and r["lower"] <= r["fit"] <= r["upper"] for r in rows)


@pytest.mark.parametrize("which", FOLDERS)
def test_report_values_agree_with_the_jobs(spark, which):
    path = folder(which)
    r = sales.sales_report_values(spark, path).first()
    assert r["n_train"] == sales.table_shape(spark, path).first()["n_rows"]
    assert r["n_columns"] == 10
    assert r["n_zipcodes"] == sales.distinct_zipcode_count(spark, path).first()["n_zipcodes"]
    assert r["naive_rmse"] == pytest.approx(sales.model_mean(spark, path).first()["rmse"])
    best = sales.best_lambda(spark, path).first()
    assert (r["best_lambda"], r["final_rmse"]) == (best["lambda"], pytest.approx(best["rmse"]))
    assert r["improvement_pct"] == pytest.approx(round((1 - r["final_rmse"] / r["naive_rmse"]) * 100, 2))
    assert float(r["mean_price_text"]) == pytest.approx(r["mean_price"], abs=0.01)
    assert "e" not in r["mean_price_text"].lower() and "," in r["naive_rmse_text"]


def test_ingest_rerun_replaces_tables(spark, tmp_path):
    path = folder("sf0.001")
    out = str(tmp_path / "ingest")
    first = sales.sales_ingest(spark, path, out_dir=out).count()
    second = sales.sales_ingest(spark, path, out_dir=out).count()
    assert first == second == sales.clean_sales(spark, path).count()


def test_training_profile_writes_every_table(spark, tmp_path):
    rows = sales.training_profile(spark, folder("sf0.001"), out_dir=str(tmp_path / "profile")).collect()
    assert len(rows) == 15 and "weekly_price_trend" in {r["table"] for r in rows}
    assert all(r["rows"] > 0 for r in rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = [
    "clean_sales",
    "stratified_split",
    "csv_scan",
    "score_feed_sales",
    "column_summary",
    "zipcode_price_boxes",
    "year_built_trend",
    "weekly_mean",
    "predict_effects",
    "validation_unseen_levels",
    "price_histogram_by_borough",
]


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(sales, name)(spark, folder("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scoring_uses_broadcast_lookups(spark):
    plan = _plan(sales.predict_effects(spark, folder("sf0.001")))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_clean_scan_prunes_columns_and_pushes_filters(spark):
    df = clean_sales(sale_records(spark, folder("sf0.001")))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sale_price), IsNotNull(zip_code)]" in plan
    for unused in ("neighborhood", "address", "apartment_number", "received_at", "land_square_feet"):
        assert unused not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_holdout_is_flagged_without_a_join(spark):
    plan = _plan(sales.stratified_split(spark, folder("sf0.001")))
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("group", ["year_month", "building_class", "borough"])
def test_price_labels_are_hash_aggregated(spark, group):
    path = folder("sf0.001")
    points = sales.distinct_price_labels(spark, path, group=group)
    for df in (points, boxplot.fences(points, "label", "price_millions"), boxplot.boxplot_stats(points), boxplot.boxplot_outliers(points)):
        assert "SortAggregate" not in _plan(df)


def test_a_table_that_was_only_read_counts_as_unchanged(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/sale_records.parquet")
    before = prep._table_state(spark, str(tmp_path))
    for file in (tmp_path / "sale_records.parquet").iterdir():
        os.utime(file, ns=(file.stat().st_atime_ns + 10**12, file.stat().st_mtime_ns))
    assert prep._table_state(spark, str(tmp_path)) == before
    spark.range(6).write.mode("overwrite").parquet(f"{tmp_path}/sale_records.parquet")
    assert prep._table_state(spark, str(tmp_path)) != before
