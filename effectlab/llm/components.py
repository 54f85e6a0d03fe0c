"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from effectlab.session import output_folder


def connected(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The ``component`` (smallest node reachable) of each ``node`` that has an
    edge to another node. Nodes are long integers; edges have no direction.

    Each round links the larger neighbours of every node, then the smaller ones,
    to the smallest of them, until only stars are left. That takes few rounds even
    for long chains. Edges stay rows: no node's neighbours are gathered, and each
    round is written out, so a lost executor repeats one round at most.
    """
    spark = edges.sparkSession
    known = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    before, rounds = None, 0
    while True:
        path, seen = output_folder(spark, "components"), Observation()
        counts = [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")]
        known.observe(seen, *counts).write.parquet(path)
        known, now = spark.read.parquet(path), tuple(seen.get.values())
        if now == before or not now[0]:
            return known.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                known.select("v", "v").distinct()
            )
        before, rounds = now, rounds + 1
        both = known.union(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        known = small.union(least.select("u", F.col("m").alias("v"))).distinct()
