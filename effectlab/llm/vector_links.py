"""Near-duplicate vectors through binary codes.

Iterative quantisation learns a rotation of the principal axes that makes the signs
of a vector's coordinates a balanced code. Codes meet in several hash tables, each
over a subset of their bits. Vectors that share a bucket are compared by the cosine
of the original vectors, so no false link is kept. Tables are added until pairs at
exactly the threshold, made from a sample, meet often enough. Several rotations keep
the tables from failing on the same pairs. The width of the tables is the one that
costs least for the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.components import connected
from effectlab.session import materialize, shuffle_partitions

MIN_COSINE = 0.95
SAMPLE = 10_000
PAIRS = 4_096  # made pairs of each kind
MISSED = 0.02  # chance to miss a pair at the threshold
TURNS = 8  # rotations, each with a code of up to 64 bits
COPY = 256  # comparisons that cost as much as one more copy of a vector
CHUNK = 1_000  # larger buckets are compared chunk by chunk


@dataclass
class Codes:
    """Learned projections to codes, and the hash tables: the code that each looks at
    and the bits it takes."""

    mean: np.ndarray
    turns: list[np.ndarray]
    tables: list[tuple[int, int]]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of codes for each vector."""
        codes = np.zeros((len(vectors), len(self.turns)), np.uint64)
        for i, turn in enumerate(self.turns):
            padded = np.zeros((len(vectors), 64), bool)
            padded[:, : turn.shape[1]] = (vectors - self.mean) @ turn > 0
            codes[:, i] = np.packbits(padded, axis=1, bitorder="little").view("<u8")[:, 0]
        return codes


def _pairs_at(cosine: float, sample: np.ndarray, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors at exactly this cosine: one vector is of the sample, the
    other lies off it in any direction or, in the second kind, towards another one."""
    own = sample[np.arange(PAIRS) % len(sample)]
    pairs = []
    for way in (rng.normal(size=own.shape), sample[rng.integers(len(sample), size=PAIRS)]):
        way = way - (way * own).sum(axis=1, keepdims=True) * own
        way /= np.maximum(np.linalg.norm(way, axis=1, keepdims=True), 1e-9)
        pairs.append((own, cosine * own + math.sqrt(max(0.0, 1 - cosine**2)) * way))
    return pairs


def _tables(differ: list[np.ndarray], size: int, n: int, rng: np.random.Generator) -> list[tuple[int, int]]:
    """The cheapest tables for ``n`` vectors in which all but ``MISSED`` of the pairs
    of each kind meet, given the bits in which their codes differ."""
    best, least = [(0, 0)], COPY + n  # one bucket for all
    for width in range(1, min(size, max(1, n.bit_length())) + 1):
        tables, missed = [], [np.ones(len(d), bool) for d in differ]
        cost = COPY + n / 2**width
        while (len(tables) + 1) * cost < least and max(m.mean() for m in missed) > MISSED:
            turn = len(tables) % TURNS
            mask = sum(1 << int(b) for b in rng.permutation(size)[:width])
            tables.append((turn, mask))
            missed = [m & (d[:, turn] & np.uint64(mask) != 0) for m, d in zip(missed, differ)]
        if max(m.mean() for m in missed) <= MISSED:
            best, least = tables, len(tables) * cost
    return best


def learn_codes(sample: np.ndarray, n: int, cosine: float = MIN_COSINE, rounds: int = 50, seed: int = 5) -> Codes:
    """Iterative quantisation of unit vectors, with tables in which pairs of ``n``
    vectors meet if their cosine is ``cosine`` or more. Rotations suit the vectors they
    are learned from better than others, so the tables are tried on the other half."""
    rng = np.random.default_rng(seed)
    sample, others = (sample[::2], sample[1::2]) if len(sample) > 1 else (sample, sample)
    mean = sample.mean(axis=0)
    centred = sample - mean
    size = min(64, sample.shape[1])
    axes = np.linalg.svd(centred.T @ centred)[0][:, :size]
    spread = centred @ axes
    turns = []
    for _ in range(TURNS):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(spread @ turn > 0, 1.0, -1.0).T @ spread)
            turn = (left @ right).T
        turns.append(axes @ turn)
    codes = Codes(mean, turns, [])
    differ = [codes.of(a) ^ codes.of(b) for a, b in _pairs_at(cosine, others, rng)]
    codes.tables = _tables(differ, size, n, rng)
    return codes


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` over links a-b."""
    root = np.arange(n)
    while True:
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _compare(ids, copies, codes, vectors, chunks, place, tables, cosine) -> dict[str, np.ndarray]:
    """Links within a bucket, or between two chunks of it. A pair counts in the
    first table in which it shares a bucket."""
    table, first, second = place
    x, y = np.flatnonzero(chunks == first), np.flatnonzero(chunks == second)
    a, b = np.nonzero(vectors[x] @ vectors[y].T >= cosine)
    a, b = x[a], y[b]
    differ = codes[a] ^ codes[b]
    new = a < b if first == second else np.ones(len(a), bool)
    for turn, mask in tables[:table]:
        new &= differ[:, turn] & np.uint64(mask) != 0
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    some = links > 0
    return {"rep": ids[some], "links": links[some].astype(np.int64), "root": ids[_roots(len(ids), a, b)][some]}


def _links(vectors: DataFrame, codes: Codes, cosine: float) -> DataFrame:
    """``rep``, ``links`` and ``root`` (a vector it is connected to) by bucket."""
    tables, turns = codes.tables, len(codes.turns)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = codes.of(_unit(batch.column(2))) if batch.num_rows else np.zeros((0, turns), np.uint64)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * turns)
            found = pa.ListArray.from_arrays(ends, pa.array(found.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], ["rep", "copies", "embedding", "code"])

    rows = materialize(vectors.mapInArrow(coded, "rep long, copies long, embedding array<float>, code array<long>"))
    signed = [(turn, int(np.uint64(mask).astype(np.int64))) for turn, mask in tables]
    value = lambda turn, mask: F.col("code")[turn].bitwiseAND(F.lit(mask).cast("long"))
    keys = F.array(*(F.struct(F.lit(t).alias("t"), value(*own).alias("v")) for t, own in enumerate(signed)))
    keyed = rows.select("*", F.explode(keys).alias("key"))
    sizes = rows.select(F.explode(keys).alias("key")).groupBy("key").count().filter("count > 1")
    keyed = keyed.join(sizes, "key").withColumn("n", F.ceil(F.col("count") / CHUNK).cast("int"))
    keyed = keyed.withColumn("chunk", F.pmod(F.xxhash64("rep"), F.col("n")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")
    dealt = keyed.select("*", other).select(
        F.col("key.t").alias("t"), F.col("key.v").alias("v"), F.least("chunk", "other").alias("i"),
        F.greatest("chunk", "other").alias("j"), "chunk", "rep", "copies", "code", "embedding",
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            here = [b for b in (rest, batch) if b is not None and b.num_rows]
            if not here:
                continue
            table, rest = pa.Table.from_batches(here).combine_chunks(), None
            place = np.stack([table[c].to_numpy() for c in ("t", "v", "i", "j")])
            cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            cuts = [0, *cuts.tolist(), table.num_rows]
            if batch is not None:
                rest = table.slice(cuts[-2]).to_batches()[0]
                cuts.pop()
            if len(cuts) < 2:
                continue
            whole = table.slice(0, cuts[-1])
            ids, copies, chunks = (whole[c].to_numpy() for c in ("rep", "copies", "chunk"))
            own = whole["code"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, turns)
            units = _unit(whole["embedding"].combine_chunks())
            out = []
            for a, b in zip(cuts, cuts[1:]):
                at = int(place[0, a]), int(place[2, a]), int(place[3, a])
                out.append(_compare(ids[a:b], copies[a:b], own[a:b], units[a:b], chunks[a:b], at, tables, cosine))
            yield pa.RecordBatch.from_pydict({k: pa.array(np.concatenate([o[k] for o in out])) for k in out[0]})

    parts = dealt.repartition(shuffle_partitions(vectors.sparkSession), "t", "v", "i", "j")
    return parts.sortWithinPartitions("t", "v", "i", "j").mapInArrow(compared, "rep long, links long, root long")


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def link_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``
    (other rows linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (whether it is that one).

    Null, empty and zero vectors and those with null or non-finite components link with
    nothing. Vectors of different sizes don't link with each other; codes are learned
    and pairs sought within each size. Equal vectors are compared once and count as
    often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.filter(sound & F.col("vec_id").isNotNull())
    classes = materialize(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")).select("rep", "copies", "embedding")
    )
    links = vectors.sparkSession.createDataFrame([], "rep long, links long, root long")
    for size in classes.groupBy(F.size("embedding").alias("d")).count().filter("count > 1").collect():
        own = classes.filter(F.size("embedding") == size.d)
        sample = own.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE).select("embedding").toArrow()
        codes = learn_codes(_unit(sample["embedding"].combine_chunks()), size["count"], cosine)
        links = links.union(materialize(_links(own, codes, cosine)))
    groups = connected(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    found = classes.join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    found = found.select(
        F.col("embedding").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rep").alias("c")
    )
    same = (F.col("embedding") == F.col("_same")) & F.col("vec_id").isNotNull()
    return rows.join(found, same, "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"),
        F.coalesce(F.col("c") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and groups of all ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
