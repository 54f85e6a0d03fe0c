"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

from __future__ import annotations

import datetime

import duckdb
import pytest

from effectlab.plans import comparables, sales
from effectlab.plans.sales_sql import reference_sql

from table_checks import assert_same_rows, folder

TABLES = ["sale_records", "sale_feed_lines", "building_classes"]
FOLDERS = ["sf0.01", "odd"]


def _duck(path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("which", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, which):
    path = folder(which)
    job = getattr(comparables if name == "comparable_sales" else sales, name)
    df = job(spark, path)
    con = _duck(path)
    expected_rel = con.sql(reference_sql()[name])
    assert [c.lower() for c in expected_rel.columns] == [c.lower() for c in df.columns]
    expected = [tuple(_plain(v) for v in r) for r in expected_rel.fetchall()]
    actual = [tuple(_plain(v) for v in r) for r in df.collect()]
    assert_same_rows(actual, expected)
