"""Hand-checkable cases and brute-force checks of the operators, on small
tables built here (values are made up for the tests)."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from effectlab.functions.parsing import decimal_number, round_to_week, whole_number, year_month
from effectlab.operators import boxplot, histogram, profiling, smoothing
from effectlab.operators.cleaning import clean_sales
from effectlab.operators.effects import cells, fit_effects, rmse_from_cells, score
from effectlab.operators.evaluation import best_lambda, leaderboard
from effectlab.operators.ranking import exact_quantiles, first_k_by_hash
from effectlab.operators.split import stratified_split
from effectlab.schema import SALE_FIELDS
from effectlab.sources import feed


def _train_val(spark):
    train = spark.createDataFrame(
        [(1, 1, "A", 100.0), (2, 1, "B", 200.0), (3, 2, "A", 300.0), (4, 2, "B", 400.0), (5, 2, "B", 500.0)],
        "sale_id long, borough int, building string, sale_price double",
    )
    val = spark.createDataFrame(
        [(6, 1, "A", 110.0), (7, 2, "B", 430.0)], "sale_id long, borough int, building string, sale_price double"
    )
    return train, val


def _model_rmse(spark, factors, lam, unseen="zero"):
    train, val = _train_val(spark)
    mu = train.agg(F.avg("sale_price")).first()[0]
    fit = fit_effects(cells(train, ["borough", "building"]), factors, [lam], mu)
    scored = score(cells(val, ["borough", "building"]), fit, unseen=unseen, lambdas=[lam])
    return fit, rmse_from_cells(scored, unseen=unseen).first()


@pytest.mark.parametrize(
    "factors,lam,effects,rmse",
    [
        ([], 0.0, {}, 162.7882),
        (["borough"], 0.0, {"borough": {1: -150, 2: 100}}, 35.3553),
        (["borough", "building"], 0.0, {"borough": {1: -150, 2: 100}, "building": {"A": -75, "B": 50}}, 28.5044),
        (
            ["borough", "building"],
            1.0,
            {"borough": {1: -100, 2: 75}, "building": {"A": -58.3333, "B": 37.5}},
            25.5835,
        ),
        (
            ["building", "borough"],
            0.0,
            {"borough": {1: -133.3333, 2: 88.8889}, "building": {"A": -100, "B": 66.6667}},
            35.5729,
        ),
    ],
)
def test_effect_model_hand_cases(spark, factors, lam, effects, rmse):
    fit, row = _model_rmse(spark, factors, lam)
    assert row["rmse"] == pytest.approx(rmse, abs=1e-4)
    for f, expected in effects.items():
        got = {r[f]: r["effect"] for r in fit.tables[f].collect()}
        for level, value in expected.items():
            assert got[level] == pytest.approx(value, abs=1e-4)


def test_unseen_level_zero_or_null(spark):
    train, _ = _train_val(spark)
    mu = train.agg(F.avg("sale_price")).first()[0]
    fit = fit_effects(cells(train, ["borough", "building"]), ["borough", "building"], [0.0], mu)
    row = spark.createDataFrame([(3, "A")], "borough int, building string")
    zero = score(row, fit, unseen="zero", lambdas=[0.0]).first()
    assert zero["prediction"] == pytest.approx(225.0)
    assert zero["unseen"]
    assert score(row, fit, unseen="null", lambdas=[0.0]).first()["prediction"] is None


def test_null_level_matches_null(spark):
    train = spark.createDataFrame([(None, 10.0), (None, 20.0), (1, 60.0)], "borough int, sale_price double")
    val = spark.createDataFrame([(None, 15.0)], "borough int, sale_price double")
    mu = 30.0
    fit = fit_effects(cells(train, ["borough"]), ["borough"], [0.0], mu)
    out = score(val, fit, lambdas=[0.0]).first()
    assert out["prediction"] == pytest.approx(15.0)
    assert not out["unseen"]


def test_sweep_rows_equal_separate_fits(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 4), rng.choice("ABCDE"), float(rng.randint(1, 1000))) for _ in range(300)]
    df = spark.createDataFrame(rows, "borough int, building string, sale_price double")
    train, val = df.limit(250), df.subtract(df.limit(250))
    mu = train.agg(F.avg("sale_price")).first()[0]
    tc, vc = cells(train, ["borough", "building"]), cells(val, ["borough", "building"])
    grid = [0.0, 5.0, 50.0]
    fit = fit_effects(tc, ["borough", "building"], grid, mu)
    curve = {r["lambda"]: r["rmse"] for r in rmse_from_cells(score(vc, fit, lambdas=grid), by=["lambda"]).collect()}
    for lam in grid:
        single = fit_effects(tc, ["borough", "building"], [lam], mu)
        r = rmse_from_cells(score(vc, single, lambdas=[lam])).first()["rmse"]
        assert curve[lam] == pytest.approx(r, rel=1e-12)


def test_rmse_tends_to_baseline_as_lambda_grows(spark):
    train, val = _train_val(spark)
    mu = train.agg(F.avg("sale_price")).first()[0]
    fit = fit_effects(cells(train, ["borough"]), ["borough"], [1e12], mu)
    r = rmse_from_cells(score(cells(val, ["borough"]), fit, lambdas=[1e12])).first()["rmse"]
    assert r == pytest.approx(162.7882, abs=1e-3)


def test_price_floor_number_and_text(spark):
    rows = [(i, p, "10001") for i, p in enumerate([" -  ", "0", "500", "1000", "1001", "NaN", None])]
    raw = spark.createDataFrame(rows, "record_id long, sale_price string, zip_code string")
    for f in SALE_FIELDS:
        if f not in raw.columns:
            raw = raw.withColumn(f, F.lit(None).cast("string"))
    number = [r["sale_price"] for r in clean_sales(raw).collect()]
    text = sorted(r["sale_id"] for r in clean_sales(raw, price_rule="text").collect())
    assert number == [1001.0]
    # '500', '1001' and 'NaN' sort after '1000' as text; 'NaN' keeps a null price.
    assert text == [2, 4, 5]


def test_number_parsing(spark):
    df = spark.createDataFrame([(" 12 ",), ("1.5",), ("-",), ("+7",), ("1e3",), ("NaN",), ("Infinity",), (None,)], "s string")
    out = df.select(whole_number("s").alias("i"), decimal_number("s").alias("d")).collect()
    assert [r["i"] for r in out] == [12, None, None, 7, None, None, None, None]
    assert [r["d"] for r in out] == [12.0, 1.5, None, 7.0, 1000.0, None, None, None]


def test_split_sizes_and_strata(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "sale_id long, sale_price double")
    out = stratified_split(df).collect()
    assert sum(r["is_validation"] for r in out) == 12
    by = {}
    for r in out:
        by.setdefault(r["stratum"], []).append(r)
    assert sorted(len(v) for v in by.values()) == [25, 25, 25, 25]
    assert all(sum(x["is_validation"] for x in v) == 3 for v in by.values())


def test_split_constant_and_repeated_minimum(spark):
    const = spark.createDataFrame([(i, 5.0) for i in range(10)], "sale_id long, sale_price double")
    assert {r["stratum"] for r in stratified_split(const).collect()} == {1}
    vals = [1, 1, 1, 1, 2, 3, 4, 5, 6]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "sale_id long, sale_price double")
    sizes = sorted(
        r["n"] for r in stratified_split(df).groupBy("stratum").agg(F.count("*").alias("n")).collect()
    )
    assert sizes == [2, 2, 5]


def test_split_matches_window_and_ignores_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(1, 50))) for i in range(1, 5001)]
    df = spark.createDataFrame(rows, "sale_id long, sale_price double")
    a = {r["sale_id"]: (r["stratum"], r["is_validation"]) for r in stratified_split(df).collect()}
    b = {r["sale_id"]: (r["stratum"], r["is_validation"]) for r in stratified_split(df.repartition(13)).collect()}
    assert a == b and len(a) == 5000
    # Brute force: rank inside each stratum with a window.
    strata = spark.createDataFrame([(k, v[0]) for k, v in a.items()], "sale_id long, stratum int")
    w = Window.partitionBy("stratum").orderBy(F.md5(F.concat(F.lit("1:"), F.col("sale_id").cast("string"))), "sale_id")
    ranked = strata.withColumn("rn", F.row_number().over(w)).withColumn(
        "n", F.count("*").over(Window.partitionBy("stratum"))
    )
    expected = {r["sale_id"]: r["rn"] <= math.ceil(0.1 * r["n"]) for r in ranked.collect()}
    assert expected == {k: v[1] for k, v in a.items()}


def test_first_k_by_hash_small_buckets(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(600)], "g int, id long").withColumn(
        "h", F.md5(F.col("id").cast("string"))
    )
    out = first_k_by_hash(df, "g", "h", "id", "pick", digits=2, k={0: 17, 1: 1, 2: 200}).collect()
    w = Window.partitionBy("g").orderBy("h", "id")
    expected = {
        r["id"]: r["rn"] <= {0: 17, 1: 1, 2: 200}[r["g"]]
        for r in df.withColumn("rn", F.row_number().over(w)).collect()
    }
    assert {r["id"]: r["pick"] for r in out} == expected


def _type7(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


def test_exact_quantiles_against_numpy_with_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 300))) for _ in range(3000)]
    rows += [(g, float(rng.randint(0, 50))) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))]
    rows += [("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["g"], blocks=5).collect()}
    assert "nulls" not in got
    for g in ("hot", "a", "b", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(_type7(vals, p))


def test_box_whiskers_clamp_and_outlier(spark):
    pts = spark.createDataFrame([("x", v) for v in (1.0, 2.0, 3.0, 10.0)], "label string, price_millions double")
    row = boxplot.boxplot_stats(pts).first()
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    assert (row["lower"], row["upper"], row["n_outliers"]) == (1.0, 4.75, 1)
    assert [r["price_millions"] for r in boxplot.boxplot_outliers(pts).collect()] == [10.0]


def test_first_per_group_takes_smallest_key(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (2, "b", 5.0), (3, "b", 7.0)], "sale_id long, label string, sale_price double")
    out = sorted((r["sale_price"], r["label"]) for r in profiling.first_per_group(df, "sale_price", "label").collect())
    assert out == [(5.0, "a"), (7.0, "b")]


def test_group_count_filters(spark):
    rows = [(g, 1.0) for g in range(9) for _ in range(20)]
    many = spark.createDataFrame(rows, "k int, sale_price double")
    few = spark.createDataFrame([(g, 1.0) for g in range(10)], "k int, sale_price double")

    def gm(df, **kw):
        return profiling.group_means(df, "k", **kw)

    assert profiling.keep_if_enough_groups(gm(many), 10).count() == 0
    assert profiling.keep_if_enough_groups(gm(few), 10).count() == 10
    assert gm(many, min_rows=10).count() == 9
    assert gm(few, min_rows=10).count() == 0


def test_histogram_centred_right_closed_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0.1, 0.25, 0.26, 0.75, 1.8)], "x double")
    out = [(r["bin_center"], r["count"]) for r in histogram.histogram_width(df, "x", 0.5).orderBy("bin_index").collect()]
    assert out == [(0.0, 2), (0.5, 2), (1.0, 0), (1.5, 0), (2.0, 1)]


def test_histogram_bins_equal_values_and_facets(spark):
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in histogram.histogram_bins(same, "v", 10).collect()] == [(0, 3.0, 2)]
    df = spark.createDataFrame([(1, 0.1), (2, 1.9), (None, 0.6)], "b int, x double")
    out = histogram.histogram_width(df, "x", 0.5, facet="b")
    assert out.count() == 3 * 5
    assert out.agg(F.sum("count")).first()[0] == 3


def test_best_lambda_skips_null_and_prefers_smaller(spark):
    curve = spark.createDataFrame([(0.0, None), (250.0, 1.0), (500.0, 1.0)], "lambda double, rmse double")
    assert best_lambda(curve).first()["lambda"] == 250.0


def test_leaderboard_improvement(spark):
    board = leaderboard(spark, [(1, "base", 10.0), (2, "better", 9.0), (3, "missing", None)]).collect()
    assert [r["improvement_pct"] for r in board] == [0.0, 10.0, None]


def test_year_month_and_week(spark):
    df = spark.createDataFrame(
        [
            (datetime.date(2016, 9, 1), 0),
            (datetime.date(2016, 10, 1), 0),
        ],
        "d date, s int",
    )
    assert [r[0] for r in df.select(year_month("d")).collect()] == ["2016-9", "2016-10"]
    cases = [
        (datetime.date(2017, 1, 1), 0, datetime.date(2017, 1, 1)),
        (datetime.date(2017, 1, 4), 0, datetime.date(2017, 1, 1)),
        (datetime.date(2017, 1, 4), 12 * 3600, datetime.date(2017, 1, 8)),
        (datetime.date(2017, 1, 5), 0, datetime.date(2017, 1, 8)),
        (datetime.date(2017, 1, 7), 0, datetime.date(2017, 1, 8)),
    ]
    weeks = spark.createDataFrame([(d, s) for d, s, _ in cases], "d date, s int").select(round_to_week("d", "s")).collect()
    assert [r[0] for r in weeks] == [c[2] for c in cases]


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
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y))
        out.append(beta[0])
    return np.array(out)


def test_loess_matches_numpy_and_reproduces_quadratic(spark):
    rng = np.random.default_rng(5)
    x = np.arange(1900, 2000, dtype=float)
    y = 0.5 + 0.01 * (x - 1950) + rng.normal(0, 0.2, x.size)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    fit = [r["fit"] for r in smoothing.loess(df, "x", "y").orderBy("grid_index").collect()]
    assert np.allclose(fit, _loess_numpy(x, y), atol=1e-9)
    band = smoothing.loess(df, "x", "y").collect()
    assert all(r["lower"] <= r["fit"] <= r["upper"] for r in band)
    quad = spark.createDataFrame([(float(a), float(2 + 3 * a - 0.5 * a * a)) for a in range(20)], "x double, y double")
    for r in smoothing.loess(quad, "x", "y").collect():
        assert r["fit"] == pytest.approx(2 + 3 * r["x"] - 0.5 * r["x"] ** 2, abs=1e-6)


def test_loess_too_few_points(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    assert all(r["fit"] is None for r in smoothing.loess(df, "x", "y").collect())


HEADER = ",".join(["H"] * 21)


def test_csv_line_rules(spark):
    good = ",".join(["1", "PARK", '"05 COOPS, WALKUP"', "2", "10", "20", "", "A1", '"1 MAIN ST ""B"""'] + ["0"] * 10 + ["650000", "2024-03-02 00:00:00"])
    # Lines made up for the test: one per rule of the parser.
    lines = [
        ("f", 1, good),
        ("f", 2, good + "\r"),
        ("f", 3, ""),
        ("f", 4, '"' + good),
        ("f", 5, "1,2,3"),
        ("f", 6, "," + good[good.index(",") + 1:]),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    classified = feed.classify_lines(df)
    kinds = {r["line_no"]: r["kind"] for r in classified.collect()}
    assert kinds == {1: "data", 2: "data", 3: "quarantine", 4: "quarantine", 5: "quarantine", 6: "data"}
    parsed = {r["line_no"]: r for r in feed.parsed_fields(classified).collect()}
    assert parsed[1]["building_class_category"] == "05 COOPS, WALKUP"
    assert parsed[1]["address"] == '1 MAIN ST "B"'
    assert parsed[1]["ease_ment"] is None
    assert parsed[2]["sale_date"] == "2024-03-02 00:00:00"
    assert parsed[6]["borough"] is None and parsed[6]["neighborhood"] == "PARK"


def test_feed_lines_from_whole_files(spark):
    files = spark.createDataFrame([("a.csv", "x\r\n\ny\n"), ("b.csv", "z")], "file_name string, value string")
    out = sorted(tuple(r) for r in feed.lines_from_text(files).collect())
    assert out == [("a.csv", 1, "x\r"), ("a.csv", 2, ""), ("a.csv", 3, "y"), ("b.csv", 1, "z")]


def test_column_summary_kinds(spark):
    df = spark.createDataFrame(
        [(1, "a", datetime.date(1970, 1, 2)), (2, None, None), (3, "b", datetime.date(1970, 1, 4)), (10, "c", None)],
        "n int, t string, d date",
    )
    rows = {r["column"]: r for r in profiling.column_summary(df, ["n", "t", "d"]).collect()}
    assert rows["n"]["kind"] == "number" and rows["n"]["q1"] == 1.75 and rows["n"]["q3"] == 4.75
    assert rows["t"]["kind"] == "text" and rows["t"]["n_missing"] == 1 and rows["t"]["min"] is None
    assert rows["d"]["kind"] == "date" and rows["d"]["min"] == 1.0 and rows["d"]["n_missing"] == 2


def test_read_sales_csv_matches_line_parser(spark, tmp_path):
    good = ",".join(["1", "PARK", '"05 COOPS, WALKUP"', "2", "10", "20", "", "A1", '"1 MAIN ST ""B"""'] + ["0"] * 10 + ["650000", "2024-03-02 00:00:00"])
    other = ",".join(["3", " BAY ", "01 ONE FAMILY"] + [""] * 16 + ["900000", "2024-05-01 00:00:00"])
    from effectlab.schema import CSV_HEADER

    # A delivered file made up for the test.
    (tmp_path / "sales_b1.csv").write_text("\n".join([CSV_HEADER, good, other, "1,2,3"]) + "\n")
    everything = feed.read_sales_csv(spark, str(tmp_path)).cache()
    assert everything.count() == 3
    assert [r["malformed_line"] for r in everything.collect()] == [None, None, "1,2,3"]
    read = everything.where("malformed_line IS NULL").drop("file_name", "malformed_line").collect()
    files = feed.read_feed_files(spark, str(tmp_path))
    parsed = feed.parsed_fields(feed.classify_lines(files)).orderBy("line_no").drop("file_name", "line_no").collect()
    everything.unpersist()
    assert [tuple(r) for r in read] == [tuple(r) for r in parsed]
    assert read[0]["address"] == '1 MAIN ST "B"' and read[1]["neighborhood"] == "BAY"


def test_split_with_one_price_holding_a_third_of_rows(spark):
    rng = random.Random(21)
    rows = [(i, 650000.0 if i % 3 == 0 else float(rng.randint(1001, 5_000_000))) for i in range(1, 6001)]
    df = spark.createDataFrame(rows, "sale_id long, sale_price double")
    out = {r["sale_id"]: (r["stratum"], r["is_validation"]) for r in stratified_split(df).collect()}
    prices = np.array([p for _, p in rows])
    cuts = sorted({float(np.quantile(prices, q)) for q in (0.25, 0.5, 0.75)} - {float(prices.min())})
    cuts = [c for c in cuts if c > prices.min()]
    for sale_id, price in rows:
        assert out[sale_id][0] == 1 + sum(price > c for c in cuts)
    sizes, picks = {}, {}
    for s, v in out.values():
        sizes[s] = sizes.get(s, 0) + 1
        picks[s] = picks.get(s, 0) + int(v)
    assert all(picks[s] == math.ceil(0.1 * sizes[s]) for s in sizes)


def test_release_removes_only_written_tables(spark):
    from effectlab.plans import prepared
    from effectlab.session import materialize

    prepared.release(spark)
    kept = spark.range(5)
    written = materialize(spark.range(3))
    assert written.count() == 3
    assert prepared.release(spark) == 1
    assert kept.count() == 5
    assert prepared.release(spark) == 0
