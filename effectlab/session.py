"""Session helpers: building a session, materialising intermediate tables and
broadcasting small tables only after their size has been checked."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have before we stop hinting a
# broadcast and let Spark (with AQE) pick a shuffled join instead.
BROADCAST_MAX_ROWS = 2_000_000

# Folders written by ``materialize`` in this process, so they can be released.
_WRITTEN: list[str] = []


def build_session(master: str = "local[*]", app: str = "effectlab", **conf: str) -> SparkSession:
    """A session with the settings the operators are written for.

    AQE stays on so shuffles are coalesced or split at run time, and the
    session time zone is UTC because dates are compared as calendar dates.
    Extra settings are passed as keyword arguments with dots written as
    double underscores, e.g. ``spark__sql__shuffle__partitions="8"``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the SparkContext, else from ``spark.checkpoint.dir``.
    No folder is invented: on a cluster it must be shared storage that the
    operator of the cluster names.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(HDFS, S3, ...) that every executor can reach."
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back, cutting its lineage.

    Used for tables that later steps read several times (clean rows, the
    split, cells, effect tables): the plan runs once, a lost executor
    recomputes from the written files rather than from the raw scan, and
    later reads still get column pruning and filter push-down.
    """
    spark = df.sparkSession
    path = output_folder(spark, "table")
    df.write.parquet(path)
    _WRITTEN.append(path)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the number of rows written.

    The count is observed during the write (no extra job). Any filter or
    projection of the result has at most that many rows, so the count is a
    proven bound for ``checked_broadcast``.
    """
    spark = df.sparkSession
    path = output_folder(spark, "table")
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    _WRITTEN.append(path)
    return spark.read.parquet(path), int(seen.get["rows"])


def drop_materialized(spark: SparkSession) -> int:
    """Delete the folders that ``materialize`` wrote in this process and
    return how many were removed. DataFrames read from them become unusable,
    so call this when the jobs of a run are done. Nothing else is touched."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _WRITTEN:
        path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for a job's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/effectlab-{job}-{uuid.uuid4().hex[:12]}"


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` only when it holds at most ``max_rows`` rows.

    ``known_rows`` is a proven upper bound on the rows of ``df`` (such as the
    count of the materialised table it filters); without one, ``df`` is
    counted, so it should be small and cheap to compute (an aggregate or a
    lookup table). Beyond the bound the table is returned as it is and Spark
    plans a shuffled join, which AQE can still turn into a broadcast from
    run-time sizes.
    """
    rows = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if rows <= max_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
