"""Streaming jobs on small landing folders built here (rows made up for the
tests): restarts lose and repeat nothing, late rows update their week, and
CSV files are split into clean rows and quarantined lines."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from effectlab.operators.cleaning import clean_sales
from effectlab.plans import sale_streams, sales
from effectlab.schema import CSV_HEADER, SALE_FIELDS, SALE_RECORDS_SCHEMA
from effectlab.streaming import ingest


def _raw(spark, rows):
    """Raw rows from (record_id, received_at, price, sale_date) tuples."""
    full = []
    for rid, received, price, sale_date in rows:
        values = {f: None for f in SALE_FIELDS}
        values.update(borough="1", zip_code="10001", sale_price=price, sale_date=sale_date)
        full.append((rid, received, "feed.csv", *[values[f] for f in SALE_FIELDS]))
    return spark.createDataFrame(full, SALE_RECORDS_SCHEMA)


def _ts(day):
    return datetime.datetime(2024, 3, day, 12, 0, tzinfo=datetime.timezone.utc)


def test_clean_stream_restart_keeps_each_row_once(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = _raw(spark, [(1, _ts(1), "5000", "2024-03-01 00:00:00"), (2, _ts(2), "0", "2024-03-01 00:00:00")])
    second = _raw(spark, [(3, _ts(3), "7000", "2024-03-02 00:00:00")])
    first.write.mode("append").parquet(landing)
    ingest.start_clean_stream(spark, landing, table, ckpt).awaitTermination()
    # A restart with nothing new adds nothing.
    ingest.start_clean_stream(spark, landing, table, ckpt).awaitTermination()
    second.write.mode("append").parquet(landing)
    ingest.start_clean_stream(spark, landing, table, ckpt).awaitTermination()
    got = sorted(r["sale_id"] for r in spark.read.parquet(table).collect())
    expected = sorted(r["sale_id"] for r in clean_sales(first.unionByName(second)).collect())
    assert got == expected == [1, 3]


def test_weekly_stream_late_row_updates_its_week(spark, tmp_path):
    landing, updates, ckpt = str(tmp_path / "in"), str(tmp_path / "upd"), str(tmp_path / "ckpt")
    _raw(spark, [(1, _ts(3), "2000000", "2024-03-03 00:00:00")]).write.mode("append").parquet(landing)
    ingest.start_weekly_mean_stream(spark, landing, updates, ckpt).awaitTermination()
    # Arrives months after its sale date, in the same week as record 1.
    late = datetime.datetime(2024, 9, 1, tzinfo=datetime.timezone.utc)
    _raw(spark, [(2, late, "4000000", "2024-03-04 00:00:00")]).write.mode("append").parquet(landing)
    ingest.start_weekly_mean_stream(spark, landing, updates, ckpt).awaitTermination()
    rows = ingest.weekly_means(spark, updates).collect()
    assert [(r["week"], r["n"], r["price_millions"]) for r in rows] == [(datetime.date(2024, 3, 3), 2, 3.0)]


def test_csv_stream_splits_clean_rows_and_quarantine(spark, tmp_path):
    landing, table, quarantine, ckpt = (str(tmp_path / d) for d in ("in", "out", "bad", "ckpt"))
    (tmp_path / "in").mkdir()
    good = ",".join(["1", "PARK", "01 ONE FAMILY"] + [""] * 7 + ["10001"] + [""] * 8 + ["650000", "2024-03-02 00:00:00"])
    # A delivered file made up for the test: header, one sale, one cut line.
    (tmp_path / "in" / "sales_b1.csv").write_text("\n".join([CSV_HEADER, good, '"1,PARK']) + "\n")
    ingest.start_csv_ingest_stream(spark, landing, table, quarantine, ckpt).awaitTermination()
    clean = ingest.read_batches(spark, table).collect()
    bad = ingest.read_batches(spark, quarantine).collect()
    assert [(r["file_name"], r["line_no"], r["sale_price"]) for r in clean] == [("sales_b1.csv", 2, 650000.0)]
    assert [(r["line_no"], r["line"]) for r in bad] == [(3, '"1,PARK')]
    assert ingest.read_batches(spark, table).where(F.col("zipcode") != 10001).count() == 0


def test_streamed_sale_table_equals_the_batch_jobs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clean = sales.clean_sales(spark, folder)
    streamed = sale_streams.sales_ingest_stream(spark, folder).select(*clean.columns)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, clean.collect()))
    assert sum(r["n"] for r in sale_streams.weekly_mean_stream(spark, folder).collect()) == clean.count()
