"""Remove long byte strings that also occur in an earlier document.

Every window of ``MATCH`` bytes belongs to an anchor, the 16 bytes in it with the
smallest hash, so equal windows have equal anchors. Anchors that occur in a single
document are put aside. Around the others, the bytes that their windows cover are
dealt out by anchor, and each task sorts the suffixes of its share: windows that
are neighbours there with a common prefix of ``MATCH`` bytes are equal, and all but
those of the smallest document id are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.suffixes import repeats, suffix_array
from effectlab.llm.words import batches_of, text_bytes
from effectlab.session import materialize, shuffle_partitions

MATCH, GRAM = 50, 16
SHARE_BYTES = 6_000_000
ANCHOR_SLICE = 1_000_000


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor in texts that begin at ``at``: text
    index, first window, last window and hash of the anchor."""
    n = len(data)
    if n < MATCH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((n + 1,), "<u8", buffer=padded, strides=(1,))
    count = n - GRAM + 1
    h = (eights[:count] * np.uint64(0x9E3779B97F4A7C15)) ^ (eights[8 : 8 + count] + np.uint64(0x632BE59BD9B4E019))
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    width = 1
    while 2 * width <= MATCH - GRAM + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = MATCH - GRAM + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int64)
    long = np.diff(at) >= MATCH
    np.add.at(inside, at[:-1][long], 1)
    np.add.at(inside, at[1:][long] - MATCH + 1, -1)
    valid = np.cumsum(inside[:-1]) > 0
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    end = valid.copy()
    end[:-1] &= ~valid[1:] | (anchor[1:] != anchor[:-1])
    # 48 bits are enough: anchors that meet by chance are told apart by their bytes.
    return np.searchsorted(at, first, "right") - 1, first, np.flatnonzero(end), h[anchor[first]] >> np.uint64(16)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor of a document once. Texts are taken in small slices, which stay in
    the processor's cache and leave 16 bits for the number of a text in its slice."""
    for batch in batches:
        for a, b in batches_of(batch.column(1), ANCHOR_SLICE):
            text, _, _, h = anchors(*text_bytes(batch.column(1).slice(a, b - a)))
            texts, number = np.unique(text, return_inverse=True)
            found = np.unique(h | number.astype(np.uint64) << np.uint64(48))
            ids = batch.column(0).slice(a, b - a).to_numpy()[texts[(found >> np.uint64(48)).astype(np.int64)]]
            h = (found & np.uint64((1 << 48) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(h), pa.array(ids)], ["h", "doc_id"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the shared anchors of each text.

    Of equal pieces in a batch only those of the smallest document id go on. The
    others repeat an earlier document from end to end, so they become finished
    ranges (``stop`` is set, ``piece`` is null) and a passage that very many
    documents hold doesn't fill the task of its anchor.
    """
    for batch in batches:
        for a, b in batches_of(batch.column(1)):
            data, at = text_bytes(batch.column(1).slice(a, b - a))
            text, first, last, h = anchors(data, at)
            ids = batch.column(0).slice(a, b - a).to_numpy()
            lists = batch.column(2).slice(a, b - a)
            shared = np.unique(lists.flatten().to_numpy())
            keep = np.isin(h.view(np.int64), shared)
            text, first, last, h = text[keep], first[keep], last[keep], h[keep]
            raw, doc = data.tobytes(), ids[text]
            pieces = pa.array([raw[i : j + MATCH] for i, j in zip(first.tolist(), last.tolist())], pa.binary())
            which = pieces.dictionary_encode().indices.to_numpy()
            least = np.full(len(which), np.iinfo(np.int64).max)
            np.minimum.at(least, which, doc)
            done = doc > least[which]
            yield _piece_rows(h[~done].view(np.int64), doc[~done], (first - at[text])[~done], piece=pieces.filter(pa.array(~done)))
            # Neighbouring finished pieces of a text make one range.
            text, first, last = text[done], first[done], last[done]
            new = np.append(True, (text[1:] != text[:-1]) | (first[1:] != last[:-1] + 1))[: len(text)]
            end = np.append(new[1:], True)[: len(text)]
            doc, begin = ids[text[new]], at[text[new]]
            yield _piece_rows(doc, doc, first[new] - begin, stop=last[end] + MATCH - begin)


def _piece_rows(h: np.ndarray, doc_id: np.ndarray, start: np.ndarray, stop=None, piece=None) -> pa.RecordBatch:
    stop = pa.nulls(len(h), pa.int64()) if stop is None else pa.array(stop)
    piece = pa.nulls(len(h), pa.binary()) if piece is None else piece
    columns = [pa.array(h), pa.array(doc_id), pa.array(start), stop, piece]
    return pa.RecordBatch.from_arrays(columns, ["h", "doc_id", "start", "stop", "piece"])


def _marked(table: pa.Table) -> pa.RecordBatch:
    """Byte ranges of the pieces of a table that repeat an earlier document."""
    pieces = table["piece"].combine_chunks().dictionary_encode()
    which, ids, start = pieces.indices.to_numpy(), table["doc_id"].to_numpy(), table["start"].to_numpy()
    data, at = text_bytes(pieces.dictionary.cast(pa.large_binary()).view(pa.large_string()))
    least = np.full(len(at) - 1, np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids)
    order = suffix_array(data)
    group = np.cumsum(~repeats(data, order, MATCH)) - 1
    size = np.diff(at)
    whole = (np.arange(MATCH, len(data) + MATCH) <= np.repeat(at[1:], size))[order]
    earliest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group[whole], np.repeat(least, size)[order[whole]])
    first = np.empty(len(data), np.int64)
    first[order] = np.where(whole, earliest[group], np.iinfo(np.int64).max)
    # Every window of every occurrence of a piece, and the runs of marked ones.
    n = size[which] - MATCH + 1
    row = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    hit = first[at[which[row]] + offset] < ids[row]
    begins, ends = hit.copy(), hit.copy()
    begins[1:] &= ~hit[:-1] | (row[1:] != row[:-1])
    ends[:-1] &= ~hit[1:] | (row[1:] != row[:-1])
    i, j = np.flatnonzero(begins), np.flatnonzero(ends)
    names = ["doc_id", "a", "b"]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row[i]], start[row[i]] + offset[i], start[row[j]] + offset[j] + MATCH)], names)


def _marked_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces in shares of whole anchors of about ``SHARE_BYTES``. Finished
    ranges pass through."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in chain(batches, [None]):
        if batch is not None:
            done = batch.filter(batch["stop"].is_valid())
            yield pa.RecordBatch.from_arrays([done["doc_id"], done["start"], done["stop"]], ["doc_id", "a", "b"])
            batch = batch.filter(batch["stop"].is_null())
        if batch is not None and batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if held and (batch is None or size >= SHARE_BYTES):
            table = pa.Table.from_batches(held)
            h = table["h"].to_numpy()
            cut = len(h) if batch is None else int(np.searchsorted(h, h[-1]))
            if cut:
                yield _marked(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held) if cut else 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, ranges in zip(*(c for c in batch.columns)):
            data, merged = (text.as_py() or "").encode(), []
            for a, b in sorted((r["a"], r["b"]) for r in ranges.as_py() or []):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            kept, at = hashlib.sha256(), 0
            for a, b in merged:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            rows.append((key.as_py(), len(data), sum(b - a for a, b in merged), len(merged), kept.hexdigest(), [{"a": a, "b": b} for a, b in merged]))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the byte range ``a`` to ``b`` (exclusive) of strings of
    ``MATCH`` bytes or more that also start in a document with a smaller id. The
    ranges may touch or overlap."""
    n = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    seen = rows.mapInArrow(_anchor_rows, "h long, doc_id long").repartition(n, "h").sortWithinPartitions("h")
    shared = materialize(seen.mapInArrow(_shared, "h long, doc_id long"))
    by_doc = shared.groupBy("doc_id").agg(F.collect_list("h").alias("shared"))
    pieces = rows.join(by_doc, "doc_id").select("doc_id", "text", "shared")
    pieces = pieces.mapInArrow(_pieces, "h long, doc_id long, start long, stop long, piece binary")
    return pieces.repartition(n, "h").sortWithinPartitions("h").mapInArrow(_marked_shares, "doc_id long, a long, b long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor is in several documents. Only
    the last row of a batch waits for the next one."""
    last = None  # h, doc_id and whether the row was let through
    for batch in batches:
        if not batch.num_rows:
            continue
        h, ids = (batch.column(i).to_numpy() for i in (0, 1))
        more = np.zeros(len(h), bool)
        equal = h[1:] == h[:-1]
        more[1:] |= equal
        more[:-1] |= equal
        out_h, out_ids = [], []
        if last and last[0] == h[0]:
            more[0] = True
            if not last[2]:
                out_h.append(last[0])
                out_ids.append(last[1])
        last = (h[-1], ids[-1], bool(more[-1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.array(x, np.int64), y[more])) for x, y in ((out_h, h), (out_ids, ids))], ["h", "doc_id"]
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` (of the remaining bytes) and the ``removed`` byte ranges.

    A null text is empty. Rows with the same id count as one document, so they
    don't shorten each other. Rows with a null id stay whole.
    """
    ranges = materialize(repeated_ranges(docs)).groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("ranges"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ranges, "doc_id", "left")
    return rows.select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<a:bigint,b:bigint>>"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents``."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("removed")
