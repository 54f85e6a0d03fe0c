"""Compact files of token ids: encode a table of texts, read the ids back.

The store is a folder of Parquet files in ascending id order. Each row is a
shard: whole documents of together about ``SHARD_TOKENS`` ids, one frequency
table for all of them, and segments coded with interleaved range asymmetric
numeral systems (see ``rans``). Shards are independent, so readers decode them
in parallel, and each segment carries a checksum.
"""

from __future__ import annotations

import gc
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.llm import rans
from effectlab.llm.tokens import encoder, slices, tokenizer_file
from effectlab.session import output_folder, shuffle_partitions

SHARD_TOKENS = 1 << 21
END_ID = 2

SHARD_SCHEMA = (
    "part int, shard int, keys array<bigint>, lengths array<bigint>, symbols binary, freqs binary, "
    "segments array<struct<n:int,states:binary,words:binary,crc32:bigint>>"
)
_SHARD_TYPE = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int32()),
        ("keys", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("symbols", pa.binary()),
        ("freqs", pa.binary()),
        (
            "segments",
            pa.list_(
                pa.struct(
                    [("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())]
                )
            ),
        ),
    ]
)


def _shard(part: int, shard: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(ids), "<u4")
    table = rans.Table.of(tokens)
    row = {
        "part": part,
        "shard": shard,
        "keys": keys,
        "lengths": [len(x) // 4 for x in ids],
        "symbols": table.symbols.tobytes(),
        "freqs": table.freqs.tobytes(),
        "segments": rans.encode(tokens, table),
    }
    return pa.RecordBatch.from_pylist([row], schema=_SHARD_TYPE)


def write_store(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise every whole text, append ``end_id`` to each document and write
    the store to the new folder ``path`` in ascending id order.

    A null or empty text holds only the end id. Rows with a null id come first,
    repeated ids stay together in no set order, and other columns are ignored.
    """
    file, end = tokenizer_file(tokenizer), int(end_id).to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # many short-lived strings and no cycles
        encode, part = encoder(file).encode, TaskContext.get().partitionId()
        keys: list = []
        ids: list[bytes] = []
        size = shard = 0
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, some in slices(texts):
                for key, found in zip(names[start:], encode(some)):
                    keys.append(key)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= shard_tokens:
                        yield _shard(part, shard, keys, ids)
                        keys, ids, size, shard = [], [], 0, shard + 1
        if keys:
            yield _shard(part, shard, keys, ids)

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "key").sortWithinPartitions("key")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def documents_of(row: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """The (id, token ids) of each document in a shard."""
    table = rans.Table(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["freqs"], "<u4"))
    decode = rans.Decoder(table).decode
    tokens = np.concatenate([decode(s) for s in row["segments"]])
    ends = np.cumsum(row["lengths"])
    for key, end, n in zip(row["keys"], ends, row["lengths"]):
        yield key, tokens[end - n : end]


def read_digest(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store and describe each document: its ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [(k, len(t), zlib.crc32(t.tobytes())) for k, t in documents_of(row)]
                keys, lengths, crcs = map(list, zip(*found))
                before = (np.cumsum(lengths) - lengths).tolist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * len(keys), pa.int32()),
                        "shard": pa.array([row["shard"]] * len(keys), pa.int32()),
                        "doc_id": pa.array(keys, pa.int64()),
                        "before": pa.array(before, pa.int64()),
                        "n_tokens": pa.array(lengths, pa.int64()),
                        "ids_crc32": pa.array(crcs, pa.int64()),
                    }
                )

    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = store.select(
        "part", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")
    )
    # One number for each range partition reaches the driver, not one for each shard.
    parts = sorted((r["part"], r["n"]) for r in sizes.groupBy("part").agg(F.sum("n").alias("n")).collect())
    total, offsets = 0, []
    for part, n in parts:
        offsets.append((part, total))
        total += n
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("in_part"))
    starts = earlier.join(F.broadcast(spark.createDataFrame(offsets, "part int, offset long")), "part")
    rows = store.mapInArrow(
        digest, "part int, shard int, doc_id long, before long, n_tokens long, ids_crc32 long"
    )
    return rows.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("offset") + F.col("in_part") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token store of ``documents`` and describe each document as read
    back from its files."""
    path = output_folder(spark, "token-store")
    write_store(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_digest(spark, path)
