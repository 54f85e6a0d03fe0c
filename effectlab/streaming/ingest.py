"""Structured Streaming jobs over arriving sale data.

All three jobs are restartable: progress lives in the checkpoint folder, and
every output write is keyed by micro-batch id (or goes through the file sink's
commit log), so a batch replayed after a failure or a stop replaces its own
output instead of adding to it. Late rows need no special handling: none of
the jobs drops data by watermark.

* ``start_clean_stream``      raw sale files -> clean rows (append).
* ``start_weekly_mean_stream`` raw sale files -> per-week count and price sum,
  updated whenever a row of that week arrives, however late.
* ``start_csv_ingest_stream`` delivered CSV files -> clean rows + quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from effectlab.functions.parsing import round_to_week
from effectlab.operators.cleaning import clean_sales
from effectlab.schema import SALE_RECORDS_SCHEMA
from effectlab.sources import feed


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def raw_sale_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sale rows from Parquet files landing in ``source_dir``, read with
    the declared schema (no inference)."""
    reader = spark.readStream.schema(SALE_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_clean_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving raw rows and append them to the Parquet table
    ``table_dir``. The file sink's commit log makes each batch visible once."""
    clean = clean_sales(raw_sale_stream(spark, source_dir, max_files_per_trigger))
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def start_weekly_mean_stream(
    spark: SparkSession,
    source_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``n`` and the price sum per week of all clean rows.

    The aggregation state (one row per week) lives in the checkpoint. Each
    micro-batch writes the weeks it changed to ``updates_dir/batch_id=<id>``,
    replacing that folder on replay; ``weekly_means`` reads the latest value
    of every week.
    """
    clean = clean_sales(raw_sale_stream(spark, source_dir, max_files_per_trigger), with_sale_time=True)
    weekly = clean.withColumn("week", round_to_week(F.col("sale_date"), F.col("sale_seconds"))).groupBy("week").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("price_sum")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    writer = (
        weekly.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now).start()


def weekly_means(spark: SparkSession, updates_dir: str) -> DataFrame:
    """``week, n, price_millions`` from the latest update of every week."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("week").agg(F.max_by(F.struct("n", "price_sum"), F.col("batch_id")).alias("v"))
    return latest.select(
        "week",
        F.col("v.n").cast("long").alias("n"),
        (F.col("v.price_sum") / F.col("v.n") / F.lit(1_000_000.0)).alias("price_millions"),
    )


def start_csv_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    named_folders: bool = False,
) -> StreamingQuery:
    """Parse CSV files landing in ``source_dir``; append clean rows to
    ``table_dir`` and bad lines to ``quarantine_dir``.

    Each file is read whole so its lines keep their numbers; ``named_folders``
    says where its name stands (see ``feed.whole_files``). Both outputs of
    a micro-batch go to ``batch_id=<id>`` folders that a replay replaces.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    classified = feed.classify_lines(feed.lines_from_text(feed.whole_files(reader, source_dir, named_folders)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean = clean_sales(feed.parsed_fields(batch), key=["file_name", "line_no"])
            clean.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
            feed.quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = classified.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """A table written by batch-keyed streaming output, without the batch id."""
    return spark.read.parquet(folder).drop("batch_id")
