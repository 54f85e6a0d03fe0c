"""Plain versions of the effect models, and sales made up for tests of them."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

from effectlab.schema import CLEAN_COLUMNS


def plain_fit(rows, factors, lam):
    """Mean price and one dict of effects for each factor."""
    mean = sum(r["sale_price"] for r in rows) / len(rows)
    residual, effects = [r["sale_price"] - mean for r in rows], []
    for f in factors:
        total, n = defaultdict(float), defaultdict(int)
        for r, e in zip(rows, residual):
            total[r[f]] += e
            n[r[f]] += 1
        effects.append({level: total[level] / (n[level] + lam) for level in n})
        residual = [e - effects[-1][r[f]] for r, e in zip(rows, residual)]
    return mean, effects


def plain_predict(model, factors, row):
    return model[0] + sum(e.get(row[f], 0.0) for f, e in zip(factors, model[1]))


def plain_rmse(model, factors, rows):
    return math.sqrt(sum((r["sale_price"] - plain_predict(model, factors, r)) ** 2 for r in rows) / len(rows))


def make_sales() -> list[dict]:
    """Sales over five months, one of which has none, with null levels and dates."""
    draw, rows = random.Random(3), []
    for i in range(240):
        month = draw.choice([11, 12, 14, 15, 16])
        row = dict.fromkeys(CLEAN_COLUMNS) | {
            "sale_id": i, "borough": draw.choice([1, 2, None]), "building": draw.choice("abc"),
            "zipcode": 10_000 + draw.randrange(month), "commercial": draw.choice([0, 0, 1]),
            "sale_date": datetime.date(2023 + (month - 1) // 12, (month - 1) % 12 + 1, draw.randint(1, 28)),
        }
        row["year_month"] = f"{row['sale_date'].year}-{row['sale_date'].month}"
        row["sale_price"] = 100_000.0 * (row["borough"] or 5) + 1_000 * (row["zipcode"] % 7) + draw.randrange(90_000)
        if i % 40 == 0:
            row["sale_date"] = row["year_month"] = None
        rows.append(row)
    return rows


SCHEMA = (
    "sale_id long, borough int, building string, zipcode int, commercial int, sale_date date, "
    "sale_price double, year_month string"
)


def sale_frame(spark, rows):
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMA)
