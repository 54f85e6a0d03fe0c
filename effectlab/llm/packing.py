"""Pack tokenised documents into training windows of several lengths.

Documents are cut into full windows of the largest tier; what remains of each is
routed to the smallest tier that holds it. Each tier's windows are filled from
its own and the shorter tiers, best fit first, and a last gap is closed with the
head of a longer remainder. So every window is exactly full, and windows of a
step group hold the same number of tokens and similar attention work.
"""

from __future__ import annotations

import gc
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.tokens import encoder, slices, tokenizer_file

WINDOW = 1024
TIERS = (1024, 512, 256, 128)
END_ID = 0
BUFFER_TOKENS = 1 << 21
STEP_TOKENS = 1 << 16

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, window long, step_group long"
)


class _Remainders:
    """Pieces (document, start, length) by length, with best-fit removal."""

    def __init__(self, most: int):
        self._by_length: list[list[tuple[int, int]]] = [[] for _ in range(most + 1)]
        self._present = 0

    def add(self, doc: int, start: int, length: int) -> None:
        self._by_length[length].append((doc, start))
        self._present |= 1 << length

    def has_over(self, length: int) -> bool:
        return self._present >> (length + 1) > 0

    def take(self, most: int) -> tuple[int, int, int] | None:
        """The longest piece of at most ``most`` tokens."""
        length = (self._present & ((1 << (most + 1)) - 1)).bit_length() - 1
        if length <= 0:
            return None
        doc, start = self._by_length[length].pop()
        if not self._by_length[length]:
            self._present ^= 1 << length
        return doc, start, length


def plan_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows (size, pieces (document, start, length)) that hold every token of
    documents of these lengths once. All are exactly full; what is left in the
    end fills windows of falling powers of two below the smallest tier."""
    longest = tiers[0]
    rest = _Remainders(longest)
    windows = []
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        windows.extend((longest, [(doc, start, longest)]) for start in range(0, whole, longest))
        if n > whole:
            rest.add(doc, whole, n - whole)
    left = sum(n % longest for n in lengths)
    tails = [1 << k for k in reversed(range(tiers[-1].bit_length() - 1))]
    for size, shorter in zip([*tiers, *tails], [*tiers[1:], *[0] * (1 + len(tails))]):
        # A tier is done when every remainder fits the next one.
        while left >= size and rest.has_over(shorter):
            pieces, gap = [], size
            while gap:
                if piece := rest.take(gap):
                    pieces.append(piece)
                    gap -= piece[2]
                else:
                    doc, start, length = rest.take(longest)
                    pieces.append((doc, start, gap))
                    rest.add(doc, start + gap, length - gap)
                    gap = 0
            windows.append((size, pieces))
            left -= size
    return windows


def step_groups(windows: list, tokens: int = STEP_TOKENS) -> np.ndarray:
    """A group number for each window: windows of one size, ``tokens`` in each
    group, dealt in turns by falling attention work (squares of piece lengths)."""
    groups, first = np.zeros(len(windows), np.int64), 0
    sizes = np.array([w[0] for w in windows])
    work = np.array([sum(p[2] ** 2 for p in w[1]) for w in windows])
    for size in np.unique(sizes)[::-1]:
        own = np.flatnonzero(sizes == size)
        own = own[np.argsort(-work[own], kind="stable")]
        n = -(-len(own) // max(1, tokens // size))
        turn, place = np.divmod(np.arange(len(own)), n)
        groups[own] = first + np.where(turn % 2, n - 1 - place, place)
        first += n
    return groups


def pack(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row for each piece of a document in a window.

    Every whole text is tokenised and gets ``end_id`` at its end; a null or empty
    text holds only that id. Each input partition is packed by itself, so nothing
    is shuffled. ``window`` is the size of the piece's window, ``sequence_id``
    names it, and ``step_group`` names windows to train on together. Repeated
    rows are packed as documents of their own; other columns are ignored.
    """
    file, end = tokenizer_file(tokenizer), int(end_id).to_bytes(4, "little")

    def packed(first: int, keys: list, ids: list[bytes]) -> tuple[pa.RecordBatch, int]:
        lengths = [len(x) // 4 for x in ids]
        windows = plan_windows(lengths)
        groups = step_groups(windows)
        rows = []
        for number, (size, pieces) in enumerate(windows):
            offset = 0
            for doc, start, n in pieces:
                crc = zlib.crc32(memoryview(ids[doc])[4 * start : 4 * (start + n)])
                rows.append((keys[doc], start, n, crc, lengths[doc], first + number, offset, size, first + int(groups[number])))
                offset += n
        names = [f.split()[0] for f in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names), len(windows)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # many short-lived strings and no cycles
        encode, first = encoder(file).encode, TaskContext.get().partitionId() << 40
        keys: list = []
        ids: list[bytes] = []
        size = 0
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, some in slices(texts):
                for key, found in zip(names[start:], encode(some)):
                    keys.append(key)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                if size >= BUFFER_TOKENS:
                    out, n = packed(first, keys, ids)
                    yield out
                    keys, ids, size, first = [], [], 0, first + n
        if keys:
            yield packed(first, keys, ids)[0]

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pieces, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` of a folder."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
