"""Jobs that tell how far the effect models can be trusted, and comparable sales, next
to plain versions of the same formulas."""

from __future__ import annotations

import datetime
import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.operators.split import stratified_split
from effectlab.plans import comparables, diagnostics, joint_model, prepared, sales
from effectlab.schema import NESTED_FACTORS, SHRUNK_FACTORS

from model_checks import plain_fit, plain_predict, plain_rmse, sale_frame
from table_checks import folder


def _split(spark, rows):
    return stratified_split(sale_frame(spark, rows))


def test_folds_take_turns_within_each_stratum(spark, made_up_sales):
    got = {r["sale_id"]: r for r in diagnostics.deal_folds(_split(spark, made_up_sales), 10).collect()}
    assert len(got) == len(made_up_sales)
    for stratum in {r["stratum"] for r in got.values()}:
        own = [k for k, r in got.items() if r["stratum"] == stratum]
        own.sort(key=lambda k: (hashlib.md5(f"1:{k}".encode()).hexdigest(), k))
        assert [got[k]["fold"] for k in own] == [i % 10 + 1 for i in range(len(own))]


def test_cross_validation_equals_a_fit_for_each_fold(spark, made_up_sales):
    split = _split(spark, made_up_sales)
    fold_of = {r["sale_id"]: r["fold"] for r in diagnostics.deal_folds(split, 10).collect()}
    got = {(r["step"], r["fold"]): r for r in diagnostics.cross_validate(split).collect()}
    assert len(got) == 60
    error = defaultdict(float)
    for fold in range(1, 11):
        own = [r for r in made_up_sales if fold_of[r["sale_id"]] == fold]
        others = [r for r in made_up_sales if fold_of[r["sale_id"]] != fold]
        for k in range(5):
            r = got[k + 1, fold]
            assert (r["n"], r["lambda"]) == (len(own), None)
            assert r["rmse"] == pytest.approx(plain_rmse(plain_fit(others, NESTED_FACTORS[:k], 0), NESTED_FACTORS[:k], own))
        for lam in prepared.LAMBDAS[:3] + prepared.LAMBDAS[-1:] + [got[6, fold]["lambda"]]:
            error[lam] += len(own) * plain_rmse(plain_fit(others, SHRUNK_FACTORS, lam), SHRUNK_FACTORS, own) ** 2
        lam = got[6, fold]["lambda"]
        assert got[6, fold]["rmse"] == pytest.approx(plain_rmse(plain_fit(others, SHRUNK_FACTORS, lam), SHRUNK_FACTORS, own))
    assert min(error, key=lambda x: (error[x], x)) == lam


def test_cross_validation_of_one_sale_and_of_none(spark, made_up_sales):
    one = sale_frame(spark, made_up_sales[:1]).withColumn("stratum", F.lit(1))
    rows = diagnostics.cross_validate(one).collect()
    assert sorted(r["step"] for r in rows) == [1, 2, 3, 4, 5, 6]
    assert {(r["fold"], r["n"], r["lambda"], r["rmse"]) for r in rows} == {(1, 1, None, None)}
    assert diagnostics.cross_validate(one.limit(0)).count() == 0


def test_monthly_effects_equal_a_fit_for_each_month(spark, made_up_sales):
    effects = {f: defaultdict(list) for f in NESTED_FACTORS}
    rows_at = {f: defaultdict(int) for f in NESTED_FACTORS}
    dated = [r for r in made_up_sales if r["sale_date"]]
    for month in sorted({r["sale_date"].replace(day=1) for r in dated}):
        own = [r for r in dated if r["sale_date"].replace(day=1) == month]
        for f, levels in zip(NESTED_FACTORS, plain_fit(own, NESTED_FACTORS, 0)[1]):
            for level, e in levels.items():
                effects[f][level].append(e)
                rows_at[f][level] += sum(r[f] == level for r in own)
    got = {(r["factor"], r["level"]): r for r in diagnostics.monthly_effects(sale_frame(spark, made_up_sales)).collect()}
    assert len(got) == sum(map(len, effects.values()))
    for f, levels in effects.items():
        for level, e in levels.items():
            r = got[f, None if level is None else str(level)]
            assert (r["n"], r["n_months"]) == (rows_at[f][level], len(e))
            assert r["mean_effect"] == pytest.approx(sum(e) / len(e), abs=0.02)
            moves = [abs(b - a) for a, b in zip(e, e[1:])]
            assert r["mean_move"] == (pytest.approx(sum(moves) / len(moves), abs=0.02) if moves else None)


def test_errors_are_ranked_and_add_up(spark, made_up_sales):
    split = _split(spark, made_up_sales).cache()
    held = {r["sale_id"] for r in split.where("is_validation").collect()}
    train, rest = ([r for r in made_up_sales if (r["sale_id"] in held) == side] for side in (False, True))
    model = plain_fit(train, NESTED_FACTORS, 0)
    error = {r["sale_id"]: r["sale_price"] - plain_predict(model, NESTED_FACTORS, r) for r in rest}
    total, running = sum(e * e for e in error.values()), 0.0
    rows = diagnostics.rank_errors(prepared.SalesModels.from_split(split)).orderBy("rank").collect()
    assert [r["sale_id"] for r in rows] == sorted(error, key=lambda k: (-round(error[k] ** 2, 3), k))
    by_id = {r["sale_id"]: r for r in rest}
    for i, r in enumerate(rows):
        running += error[r["sale_id"]] ** 2
        assert r["rank"] == i + 1 and r["error"] == pytest.approx(error[r["sale_id"]])
        assert r["running_share"] == pytest.approx(running / total)
        own = by_id[r["sale_id"]]
        assert r["min_level_rows"] == min(sum(t[f] == own[f] for t in train) for f in NESTED_FACTORS)
    shares = [r["running_share"] for r in rows]
    assert shares == sorted(shares) and shares[-1] == 1


def test_error_shares_of_the_sale_table(spark):
    path = folder("sf0.01")
    rows = diagnostics.error_concentration(spark, path).collect()
    rmse = sales.model_four_effects(spark, path).first()["rmse"]
    assert math.sqrt(sum(r["error"] ** 2 for r in rows) / len(rows)) == pytest.approx(rmse)


def test_joint_effects_solve_the_ridge_equations(spark, made_up_sales, tmp_path):
    split = _split(spark, made_up_sales).cache()
    models = prepared.SalesModels.from_split(split)
    got = joint_model.tune_jointly(models, str(tmp_path / "out")).collect()
    held = {r["sale_id"] for r in split.where("is_validation").collect()}
    train, rest = ([r for r in made_up_sales if (r["sale_id"] in held) == side] for side in (False, True))
    mean = sum(r["sale_price"] for r in train) / len(train)
    names = sorted({(f, r[f]) for r in train for f in SHRUNK_FACTORS}, key=str)
    table = lambda rows: np.array([[float(r[f] == v) for f, v in names] for r in rows])
    x, y = table(train), np.array([r["sale_price"] - mean for r in train])
    score = {}
    for lam in joint_model.LAMBDAS:
        effects = np.linalg.solve(x.T @ x + lam * np.eye(len(names)), x.T @ y)
        left = np.array([r["sale_price"] - mean for r in rest]) - table(rest) @ effects
        score[lam] = math.sqrt((left**2).mean()), lam, effects
    curve = {r["lambda"]: r["rmse"] for r in spark.read.parquet(str(tmp_path / "out" / "lambda_sweep")).collect()}
    assert curve == pytest.approx({k: v[0] for k, v in score.items()})
    _, lam, effects = min(score.values(), key=lambda v: v[:2])
    assert {r["lambda"] for r in got} == {lam} and len(got) == len(names)
    found = {(r["factor"], r["level"]): (r["n"], r["effect"]) for r in got}
    for (f, v), e, n in zip(names, effects, x.sum(axis=0)):
        assert found[f, None if v is None else str(v)] == (n, pytest.approx(e, abs=0.01))
    assert spark.read.parquet(str(tmp_path / "out" / "model_mean")).first()["mean_price"] == pytest.approx(mean)


def test_latest_sales_before_each_subject(spark):
    draw = random.Random(8)
    day = lambda: draw.choice([None, *(datetime.date(2024, 1, d) for d in range(1, 13))])
    kinds = [(10001, "a")] * 6 + [(10001, "b"), (10002, "a"), (10003, None), (10004, "a")]
    rows = [(i, *draw.choice(kinds), day(), float(i)) for i in range(400)]
    schema = "sale_id long, zipcode int, building string, sale_date date, sale_price double"
    asked, known = rows[:150] + [(999, 10009, "a", datetime.date(2024, 1, 9), 1.0)], rows[150:]
    got = comparables.latest_before(spark.createDataFrame(asked, schema), spark.createDataFrame(known, schema)).collect()
    expected = []
    for k, z, b, d, _ in asked:
        fits = [r for r in known if d and b and r[3] and (r[1], r[2]) == (z, b) and r[3] < d]
        fits.sort(key=lambda r: (-r[3].toordinal(), r[0]))
        expected += [(k, i + 1, r[0], r[3], r[4]) for i, r in enumerate(fits[:5])]
    assert sorted(map(tuple, got)) == sorted(expected)
