"""Uses of the tuned effect model, next to a plain fit of the same formula."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest

from effectlab.operators.effects import cells
from effectlab.plans import forecasts, prepared, sales
from effectlab.schema import SALE_FIELDS, SALE_RECORDS_SCHEMA, SHRUNK_FACTORS

from model_checks import plain_fit, plain_predict, plain_rmse, sale_frame
from table_checks import folder


def test_backtest_equals_a_fit_for_each_month(spark, made_up_sales):
    got = {r["year_month"]: r for r in forecasts.backtest(sale_frame(spark, made_up_sales)).collect()}
    by_month = defaultdict(list)
    for r in made_up_sales:
        if r["sale_date"]:
            by_month[r["sale_date"].replace(day=1)].append(r)
    months = sorted(by_month)
    before = lambda i: [r for m in months[:i] for r in by_month[m]]
    assert set(got) == {by_month[m][0]["year_month"] for m in months[2:]}
    for i, m in enumerate(months[2:], 2):
        row = got[by_month[m][0]["year_month"]]
        tuning = [
            (plain_rmse(plain_fit(before(i - 1), SHRUNK_FACTORS, lam), SHRUNK_FACTORS, by_month[months[i - 1]]), lam)
            for lam in prepared.LAMBDAS
        ]
        model = plain_fit(before(i), SHRUNK_FACTORS, min(tuning)[1])
        assert (row["n_train"], row["n"], row["lambda"]) == (len(before(i)), len(by_month[m]), min(tuning)[1])
        assert row["rmse"] == pytest.approx(plain_rmse(model, SHRUNK_FACTORS, by_month[m]))
        assert row["naive_rmse"] == pytest.approx(plain_rmse((model[0], []), [], by_month[m]))


def test_later_sales_do_not_change_earlier_months(spark, made_up_sales):
    early = [r for r in made_up_sales if not r["sale_date"] or r["sale_date"] < datetime.date(2024, 4, 1)]
    whole = {r["year_month"]: r for r in forecasts.backtest(sale_frame(spark, made_up_sales)).collect()}
    part = forecasts.backtest(sale_frame(spark, early)).collect()
    assert part and all(r["rmse"] == pytest.approx(whole[r["year_month"]]["rmse"]) for r in part)
    assert forecasts.backtest(sale_frame(spark, [])).count() == 0


def test_missing_prices_follow_the_model_of_all_sales(spark, tmp_path):
    path = folder("odd")
    clean = sales.clean_sales(spark, path).collect()
    lam = sales.best_lambda(spark, path).first()["lambda"]
    model = plain_fit(clean, SHRUNK_FACTORS, lam)
    found = forecasts.estimate_missing_prices(spark, path, f"{tmp_path}/out").collect()
    usable = forecasts.clean_sales(spark.read.parquet(f"{path}/sale_records.parquet"), price_rule="missing")
    wanted = {r["sale_id"]: r for r in usable.collect()}
    assert len(found) == len(wanted) and not wanted.keys() & {r["sale_id"] for r in clean}
    for r in found:
        row = wanted[r["sale_id"]]
        assert r["estimate"] == pytest.approx(plain_predict(model, SHRUNK_FACTORS, row))
        assert r["unseen"] == any(row[f] not in e for f, e in zip(SHRUNK_FACTORS, model[1]))
    assert spark.read.parquet(f"{tmp_path}/out/model_mean").first()["mean_price"] == pytest.approx(model[0])
    assert spark.read.parquet(f"{tmp_path}/out/model_effects").count() == sum(map(len, model[1]))


def test_further_factors_equal_a_fit_with_five_effects(spark):
    path = folder("sf0.001")
    best = sales.best_lambda(spark, path).first()
    train, valid = prepared.training_rows(spark, path).collect(), prepared.validation_rows(spark, path).collect()
    rows = {r["factor"]: r for r in forecasts.further_factor_gain(spark, path).collect()}
    assert set(rows) == set(forecasts.FURTHER_FACTORS)
    for name, row in rows.items():
        factors = [*SHRUNK_FACTORS, name]
        model = plain_fit(train, factors, best["lambda"])
        rmse = plain_rmse(model, factors, valid)
        assert row["rmse"] == pytest.approx(rmse)
        assert row["n_unseen"] == sum(r[name] not in model[1][4] for r in valid)
        assert row["improvement_pct"] == pytest.approx((1 - rmse / best["rmse"]) * 100, abs=0.006)


def test_without_a_model_estimates_are_null(spark, tmp_path):
    """One clean sale is drawn for validation, so nothing is left to train on."""
    rows = []
    for i, price in enumerate(["5000", "0", None]):
        fields = dict.fromkeys(SALE_FIELDS) | {"zip_code": "10001", "borough": str(i % 2), "sale_price": price}
        values = fields | {"record_id": i, "received_at": datetime.datetime(2024, 1, 1), "source_file": "a.csv"}
        rows.append(tuple(values[f.name] for f in SALE_RECORDS_SCHEMA.fields))
    spark.createDataFrame(rows, SALE_RECORDS_SCHEMA).write.parquet(f"{tmp_path}/sale_records.parquet")
    found = forecasts.estimate_missing_prices(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((r["sale_id"], r["estimate"], r["unseen"]) for r in found) == [(1, None, True), (2, None, False)]
    assert {r["rmse"] for r in forecasts.further_factor_gain(spark, str(tmp_path)).collect()} == {None}
    assert sales.best_lambda(spark, str(tmp_path)).count() == 0
    assert sales.tuned_holdout_rmse(spark, str(tmp_path)).first()["rmse"] is None
    assert cells(prepared.training_rows(spark, str(tmp_path)), ["borough"]).count() == 0
