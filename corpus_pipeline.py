"""From raw documents to packed training windows, one stage after the other.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before
it kept and ``folder`` holds the tables it learns from or compares with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm import line_runs, packing, phrase_index, quality, simhash
from effectlab.llm.expressions import unused
from effectlab.session import materialize


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key and the name of its column, as ids can be null or
    repeated. It is written, so that every later read finds the same keys."""
    key = unused(docs, "row_key")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id())), key


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    name = unused(docs, "quality_score")
    scored = quality.score(docs, quality.fit(docs, labels), name)
    return scored.filter(F.col(name) >= quality.THRESHOLD).select(docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that occur in an earlier document from the later ones."""
    cut = line_runs.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and
    one row of it. Null ids come last."""
    rows, key = _keyed(docs)
    groups = simhash.near_duplicates(rows, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(key).alias("key"))
    first = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(place).alias("first"))
    return rows.join(first.select(F.col("first.key").alias(key)), key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows, key = _keyed(docs)
    found = phrase_index.contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=key)
    leaks = found.filter(F.size("spans") > 0).select(F.col("doc_id").alias(key))
    return rows.join(leaks, key, "left_anti").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into windows."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("copied_lines", drop_copied_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
