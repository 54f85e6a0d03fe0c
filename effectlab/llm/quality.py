"""Document quality from learned embeddings of words and character n-grams.

Words and byte n-grams are hashed to rows of a table of vectors. A document is
the average of its vectors, and a softmax layer over it gives the class. Training
is stochastic gradient descent in NumPy on a bounded sample of labelled rows.
Because the output is linear in the average, scoring needs one number for each
row of the table, so whole texts are scored at memory speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.words import batches_of, text_bytes, words_of
from effectlab.session import materialize

BUCKETS, DIM = 1 << 16, 8
NGRAMS = (3, 4)
SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 40_000_000
SCORED_BYTES = 1_000_000  # at a time; the features take some fifty times that
STEPS, RATE = 16_000, 2.0  # of gradient descent, however many rows there are
THRESHOLD = 0.3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes.astype(np.uint64) + np.uint64(kind)) * _MIX
    return (mixed >> np.uint64(48)).astype(np.int64)


def _groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: buckets, and the first and last (exclusive)
    place of each text among them. The kinds are words, whether a word repeats
    the one before it, and byte n-grams of each size."""
    words = words_of(column)
    ends = np.cumsum(words.per_text)
    starts = ends - words.per_text
    yield _bucket(words.hash, 1), starts, ends
    same = np.zeros(len(words.hash), np.int64)
    same[1:] = words.hash[1:] == words.hash[:-1]
    yield _bucket(same, 2), starts, ends
    data, at = text_bytes(column)
    padded = np.zeros(len(data) + 4, np.uint8)
    padded[: len(data)] = data
    fours = np.ndarray((len(data),), "<u4", buffer=padded, strides=(1,))
    for size in NGRAMS:
        grams = fours & np.uint32((1 << 8 * size) - 1)
        yield _bucket(grams, 10 + size), at[:-1], np.maximum(at[:-1], at[1:] - size + 1)


@dataclass
class Model:
    """``weights`` holds what each bucket adds to the log odds of label 1."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1 for each whole text; a null or empty text
        gets that of a document without features."""
        odds = np.full(len(column), self.bias)
        for buckets, starts, ends in _groups(column):
            total = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
            odds += (total[ends] - total[starts]) / np.maximum(1, ends - starts)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> Model:
    """Fit vectors and softmax layer to texts labelled 0 or 1. With a single
    class, or no rows, the score is the share of label 1 (0.5 without rows)."""
    y = np.array(labels, int)
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999))
    bias = np.array([0.0, np.log(share / (1 - share))])
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS), bias[1])
    docs: list[tuple[np.ndarray, np.ndarray]] = []
    column = pa.array(texts, pa.string())
    for first, last in batches_of(column, SCORED_BYTES):
        groups = list(_groups(column.slice(first, last - first)))
        for i in range(last - first):
            parts = [b[s[i] : e[i]] for b, s, e in groups]
            found, place = np.unique(np.concatenate(parts), return_inverse=True)
            share_of = np.concatenate([np.full(len(p), 1 / max(1, len(p))) for p in parts])
            docs.append((found.astype(np.int32), np.bincount(place, share_of, len(found)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, (BUCKETS, DIM)).astype(np.float32)
    layer = np.zeros((2, DIM), np.float32)
    passes = -(-STEPS // len(docs))
    steps, step = passes * len(docs), 0
    for _ in range(passes):
        for i in rng.permutation(len(docs)):
            rate = RATE * (1 - step / steps)
            step += 1
            found, weight = docs[i]
            own = vectors[found]
            mean = weight @ own
            odds = layer @ mean + bias
            p = np.exp(odds - odds.max())
            error = p / p.sum()
            error[y[i]] -= 1
            back = (error @ layer).astype(np.float32)
            layer -= (0.1 * rate * np.outer(error, mean)).astype(np.float32)
            bias -= 0.01 * rate * error
            vectors[found] = own - rate * np.outer(weight, back)
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Train on up to ``SAMPLE_ROWS`` labelled rows that are not held out. They are
    taken in the order of a hash of their ids; rows with a null label don't count. A
    text that would take the sample over ``sample_bytes`` is passed over, so a very long
    one doesn't keep out those after it."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = known.filter(~held_out() & F.col("quality").isin(0, 1)).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    order = F.struct(F.xxhash64("doc_id").alias("h"), "doc_id", F.xxhash64("text").alias("t"))
    sample = materialize(rows.select("text", "quality", order.alias("o"), F.monotonically_increasing_id().alias("row")))
    sizes = sample.select("row", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).orderBy(sample["o"]).limit(SAMPLE_ROWS)
    total, taken = 0, []
    for r in sizes.collect():
        if total + r.n <= sample_bytes:
            total += r.n
            taken.append(r.row)
    if not taken:
        return train([], [])
    found = sample.filter(F.col("row").isin(taken)).orderBy("o").select("text", "quality").toPandas()
    return train(found["text"].tolist(), found["quality"].tolist())


def score(docs: DataFrame, model: Model, name: str = "quality_score") -> DataFrame:
    """``docs`` with the column ``name``, which replaces one of that name; only ``text``
    is read for it."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [sent.value.scores(texts.slice(a, b - a)) for a, b in batches_of(texts, SCORED_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(name, scored("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each of ``documents`` with a model learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
