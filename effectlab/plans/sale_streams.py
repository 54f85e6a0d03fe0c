"""Streaming versions of the sale jobs. Each takes ``(spark, folder)``, reads the
folder's sale table as a stream up to its present end and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effectlab.session import output_folder
from effectlab.streaming import ingest


def _sale_files(folder: str) -> str:
    """The sale table as a pattern: streams read a single file only through one."""
    return f"{folder}/sale_records.parque[t]"


def sales_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sale rows, appended to a table as raw rows arrive."""
    run = output_folder(spark, "sale-stream")
    ingest.start_clean_stream(spark, _sale_files(folder), f"{run}/clean", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/clean")


def weekly_mean_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per week, updated as rows arrive, however late."""
    run = output_folder(spark, "weekly-stream")
    ingest.start_weekly_mean_stream(spark, _sale_files(folder), f"{run}/updates", f"{run}/checkpoint").awaitTermination()
    return ingest.weekly_means(spark, f"{run}/updates")
