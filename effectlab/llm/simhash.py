"""Near duplicates by the Hamming distance of 64-bit similarity fingerprints.

A table of distances to reference fingerprints (pivots) rules out pairs: by the
triangle inequality, fingerprints that differ in at most ``k`` bits have distances
to every pivot that differ by at most ``k``. Survivors are verified bit by bit.
Pairs are only looked for among fingerprints that agree in all but two of a number of
parts, which holds for any pair within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.components import connected
from effectlab.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PIVOTS = 16
BUCKET = 32  # fingerprints; larger buckets are divided by comparing more bits
PARTS = (4, 6, 16)  # into which fingerprints are cut for one round after the other


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of the words of a text, as a signed 64-bit integer: a bit
    is set if it is set in over half of the hashes of all runs of ``size`` words.
    A text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.diff(ends, prepend=0)).tolist()
    ends = (ends - 1).tolist()
    n = max(1, len(words) - size + 1)
    last = min(size, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[:n], ends[last:])], "<u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        part = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint) of every whole text."""

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(printed, "doc_id long, print long")


def pivots(n: int = PIVOTS) -> list[int]:
    """Reference fingerprints: hashes of the numbers from 0."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i), SEED)).astype(np.int64)) for i in range(n)]


def _distance(a: Column | str, b: Column | str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b) if isinstance(b, str) else b))


def _masks(parts: int, bits: int) -> list[int]:
    """Masks that each leave out ``bits`` of ``parts`` parts of a fingerprint. Two
    fingerprints within ``bits`` bits agree under at least one of them."""
    ends = [64 * i // parts for i in range(parts + 1)]
    own = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return [int(np.uint64(((1 << 64) - 1) ^ sum(left)).astype(np.int64)) for left in combinations(own, bits)]


def close_pairs(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints in column ``print`` that differ in
    at most ``bits`` (at most 2) bits.

    Fingerprints that agree under a mask share a bucket. There the pivot table rules out
    pairs, and survivors are verified. Fingerprints of buckets with more than ``BUCKET``
    are dealt out again under more and longer masks; the last ones leave out eight bits,
    so no bucket holds more than 256.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError("the maximum distance must be 0, 1 or 2 bits")
    table = [_distance("print", F.lit(p)).cast("byte").alias(f"p{i}") for i, p in enumerate(pivots())]
    near = reduce(lambda x, y: x & y, [F.abs(F.col(f"x.p{i}") - F.col(f"y.p{i}")) <= bits for i in range(PIVOTS)])
    rest, found = prints.select("print").distinct(), []
    for parts in PARTS:
        masks = enumerate(_masks(parts, bits))
        keys = [F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(mask)).alias("v")) for k, mask in masks]
        keyed = rest.select("print", F.explode(F.array(*keys)).alias("key"))
        shared = keyed.groupBy("key").count().filter("count > 1")
        met = materialize(keyed.join(shared, "key"))
        settled = met if parts == PARTS[-1] else met.filter(F.col("count") <= BUCKET)
        own = settled.select("key", "print", *table)
        pairs = own.alias("x").join(own.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.print") < F.col("y.print")) & near)
        found.append(pairs.select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).filter(_distance("a", "b") <= bits))
        rest = met.filter(F.col("count") > BUCKET).select("print").distinct()
        if rest.isEmpty():
            break
    return reduce(DataFrame.union, found).distinct()


def near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document: ``doc_id``, ``print`` and ``component_id``, the
    smallest id reachable over links of at most ``bits`` differing bits.

    Null, empty and wordless texts share fingerprint 0 and are linked like any
    others. Repeated rows stay repeated. A null id never names a component unless
    the component has no other id.
    """
    found = materialize(fingerprints(docs, size, id_col, text_col))
    classes = materialize(found.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = connected(close_pairs(classes, bits))
    members = classes.join(groups, classes["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(least, "component").select("print", "component_id")
    return found.join(named, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each of ``documents`` and the group of near duplicates
    it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
