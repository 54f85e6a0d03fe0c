"""Reading the sale tables from a folder of Parquet files.

Every table is read with its declared schema, so nothing is inferred and
Parquet column pruning and filter push-down apply to each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effectlab.schema import BUILDING_CLASSES_SCHEMA, FEED_LINES_SCHEMA, SALE_RECORDS_SCHEMA

_SCHEMAS = {
    "sale_records": SALE_RECORDS_SCHEMA,
    "sale_feed_lines": FEED_LINES_SCHEMA,
    "building_classes": BUILDING_CLASSES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale rows: loader columns plus the 21 text fields as delivered."""
    return read_table(spark, folder, "sale_records")


def sale_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the delivered CSV files: file_name, line_no, line."""
    return read_table(spark, folder, "sale_feed_lines")


def building_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The building class code list."""
    return read_table(spark, folder, "building_classes")
